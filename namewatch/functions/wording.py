"""Message templates for reports and diagnostics. Downstream scripts match on these exact strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error and warning templates, compatible with both Python's % operator and Spark's format_string.
ERROR = "Error"
FILE_NOT_FOUND = "Error: Could not load %s - file not found"
INVALID_JSON = "Error: Could not load %s - invalid JSON format"
MALFORMED_SUBSCRIPTION = (
    "Warning: Skipping malformed subscription (missing 'name' or 'url' field)"
)
NO_SUBSCRIPTIONS = "Error: No valid subscriptions found"
DOWNLOAD_FAILED = "Warning: Failed to download from '%s' (%s)"
PARSE_FAILED = "Warning: Failed to parse posts from '%s' (%s)"
NO_POSTS = "Error: No valid posts downloaded after filtering"
FOLDER_NOT_FOUND = "Error: entities directory '%s' not found"
DICTIONARY_FILE_MISSING = "Warning: Could not load %s/%s"
TOP_K_NOT_POSITIVE = "--top-k must be positive"
UNKNOWN_URL = "unknown"

# Section headings of the console report.
STATISTICS_HEADING = "============ ESTADÍSTICAS DE PROCESAMIENTO ============"
TYPES_HEADING = "============ ESTADÍSTICAS DE ENTIDADES ============"
TOP_ENTITIES_HEADING = "============ ENTIDADES NOMBRADAS MÁS FRECUENTES ============"

# Labels for the processing statistics, in report order.
STATISTIC_LABELS = {
    "feeds_success": "Feeds descargados exitosamente",
    "feeds_failed": "Feeds fallidos",
    "posts_success": "Posts descargados exitosamente",
    "posts_failed": "Posts fallidos",
    "posts_filtered": "Posts filtrados (vacíos/nulos)",
    "avg_chars": "Largo promedio en posts",
}

# Line templates for the entity types section.
TYPES_TOTAL = "Entidades totales: %s"
TYPES_SUBHEADING = "Entidades por categoría:"
TYPE_COUNT = "    [%s]: %s"

# Templates for an entity description, a full ranking line and a top-k line.
DESCRIPTION = "[%s] %s"
RANKING_LINE = "[%s] %s: %s apariciones"
TOP_LINE = "[Type=%s] %s: %s apariciones"


def description() -> Column:
    """Format the entity_type and entity_name columns as '[TYPE] NAME'."""
    return F.format_string(DESCRIPTION, "entity_type", "entity_name")


def format_count_line(template: str) -> Column:
    """Format the entity_type, entity_name and n columns using `RANKING_LINE` or `TOP_LINE`."""
    return F.format_string(template, "entity_type", "entity_name", "n")


def severity(message: Column) -> Column:
    """Return 'error' or 'warning' based on the message prefix."""
    return F.when(message.startswith(ERROR), "error").otherwise("warning")
