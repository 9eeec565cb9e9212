"""Reference SQL for `namewatch.queries.curation`."""

from namewatch.queries.data_sql import (
    ENTRIES,
    IS_VALID_POST,
    SEPARATORS,
    POST_TEXT,
    matching_ctes,
    pieces,
)

_ORIGINAL_CASE_TOKENS = f"""
written_tokens AS (
    SELECT *, unnest(words) AS written, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT post_id, fetched_at, feed_url, {pieces(POST_TEXT)} AS words FROM posts WHERE {IS_VALID_POST}))"""

DICTIONARY_AUDIT = f"""
WITH {matching_ctes()}
SELECT entity_type, entity_name, copies,
       (SELECT count(DISTINCT o.entity_type) FROM entities o WHERE lower(o.entity_name) = e.name) AS n_types,
       (SELECT count(DISTINCT o.entity_name) FROM entities o WHERE lower(o.entity_name) = e.name) AS n_spellings,
       name <> '' AND NOT regexp_matches(name, {SEPARATORS}) AS matchable,
       (SELECT count(DISTINCT post_id) FROM mentions m WHERE m.name = e.name) AS n_posts
FROM (SELECT entity_type, entity_name, lower(entity_name) AS name, count(*) AS copies FROM entities GROUP BY ALL) e"""

DICTIONARY_ACCURACY = f"""
WITH types AS (
    SELECT entity_type FROM entities UNION SELECT true_type FROM mention_labels WHERE true_type IS NOT NULL),
answers AS (
    SELECT DISTINCT label_id, true_type, entity_type
    FROM mention_labels JOIN entities ON {pieces("lower(mention)")} = [lower(entity_name)]
    WHERE true_type IS NOT NULL AND lower(mention) = lower(entity_name)),
counts AS (
    SELECT entity_type,
           (SELECT count(*) FROM mention_labels WHERE true_type = t.entity_type) AS judged,
           (SELECT count(*) FROM answers a WHERE a.entity_type = t.entity_type) AS detected,
           (SELECT count(*) FROM answers a WHERE a.entity_type = t.entity_type AND true_type = t.entity_type)
               AS correct
    FROM types t)
SELECT *, correct / nullif(detected, 0) AS "precision", correct / nullif(judged, 0) AS recall
FROM counts WHERE entity_type <> 'NotEntity' AND judged + detected > 0"""

EVERYDAY_WORD_ENTRIES = f"""
WITH {ENTRIES},
listed AS (
    SELECT lower(entity_name) AS name, count(*) AS entries
    FROM entries WHERE entity_name <> lower(entity_name) GROUP BY ALL),
used AS (
    SELECT lower(written) AS name, count(*) AS occurrences,
           count(*) FILTER (written = lower(written)) AS uncapitalised
    FROM (SELECT unnest({pieces(POST_TEXT)}) AS written FROM posts WHERE {IS_VALID_POST}) GROUP BY ALL)
SELECT * FROM listed JOIN used USING (name) WHERE occurrences >= 10 AND 4 * uncapitalised >= 3 * occurrences"""

MENTION_CONTEXTS = f"""
WITH {_ORIGINAL_CASE_TOKENS}
SELECT post_id, fetched_at, (place - 1)::INT AS token_no, lower(written) AS name, written,
       coalesce(array_to_string(words[greatest(place - 5, 1):place - 1], ' '), '') AS left_text,
       coalesce(array_to_string(words[place + 1:place + 5], ' '), '') AS right_text
FROM written_tokens WHERE lower(written) IN (SELECT lower(entity_name) FROM entities)"""

CANDIDATE_ENTITIES = rf"""
WITH {_ORIGINAL_CASE_TOKENS}
SELECT lower(written) AS token, count(*) AS occurrences,
       count(*) FILTER (regexp_matches(written, '^\p{{Lu}}')) AS capitalised,
       count(DISTINCT post_id) AS n_posts, count(DISTINCT feed_url) AS n_feeds
FROM written_tokens
WHERE regexp_full_match(written, '\pL{{3,}}') AND lower(written) NOT IN (SELECT lower(entity_name) FROM entities)
GROUP BY token HAVING n_posts >= 3 AND 5 * capitalised >= 3 * occurrences"""

# Join on the first two or last two characters: one edit cannot change both in a name of six or more characters.
MISSPELLED_ENTITIES = rf"""
WITH {ENTRIES}, {matching_ctes("posts", "entries")},
names AS (SELECT DISTINCT lower(entity_name) AS name FROM entries),
words AS (
    SELECT name AS word, count(DISTINCT post_id) AS n_posts FROM tokens ANTI JOIN names USING (name)
    WHERE regexp_full_match(name, '\pL+') GROUP BY name),
near AS (
    SELECT word, name, n_posts FROM words JOIN names ON left(word, 2) = left(name, 2)
    UNION ALL SELECT word, name, n_posts FROM words JOIN names ON right(word, 2) = right(name, 2))
SELECT DISTINCT * FROM near
WHERE length(name) >= 6 AND levenshtein(word, name) <= 4 AND list_bool_or([
    left(word, i) = left(name, i)
    AND (word[i + 2:] IN (name[i + 1:], name[i + 2:]) OR word[i + 1:] = name[i + 2:])
    FOR i IN range(length(name) + 1)])"""
