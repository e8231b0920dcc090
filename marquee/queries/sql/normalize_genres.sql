-- Each movie's genres as a list; malformed text gives the empty list.
WITH grammar AS (
    SELECT $$(?:'(?:[^'\\]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*'|"(?:[^"\\]|\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4})*")$$
               AS quoted
)
SELECT movie_id,
       CASE WHEN regexp_full_match(genres, '\s*\[\s*(' || quoted || '\s*(,\s*' || quoted || '\s*)*)?\]\s*')
            THEN list_transform(
                regexp_extract_all(genres, quoted),
                lambda item: ('"' || item[2:-2].replace('\\', '\u005c').replace('\''', '''').replace('\"', '"')
                                               .replace('"', '\"') || '"') ->> '$')
            ELSE [] END AS genres
FROM movies, grammar
