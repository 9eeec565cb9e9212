"""Entity types, their hierarchy, and their dictionary files."""

# The six entity types, in report order.
ENTITY_TYPES = (
    "Person",
    "Organization",
    "University",
    "Place",
    "Technology",
    "ProgrammingLanguage",
)

# Fallback type for entries with an unrecognized label.
DEFAULT_TYPE = "Person"

# Maps each subtype to its parent type. All other types are top-level.
PARENT_TYPES = {"University": "Organization", "ProgrammingLanguage": "Technology"}

# Maps each dictionary file name to its entity type, in load order.
DICTIONARY_FILES = {
    "people.txt": "Person",
    "universities.txt": "University",
    "languages.txt": "ProgrammingLanguage",
    "organizations.txt": "Organization",
    "places.txt": "Place",
}

# Label for a token that is not an entity in its context.
NOT_ENTITY = "NotEntity"

# Label for the grand total row across all types.
TOTAL = "total"
