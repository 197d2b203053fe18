"""The catalogue's tables and reports in plain DuckDB SQL. The tests compare both forms."""

# The records, the accepted ones, their shows, and every name that they list.
MODEL = r"""
records AS (
    SELECT *, [
        regexp_replace(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '^\s+|\s+$', '', 'g')
        FOR x IN regexp_extract_all(',' || raw_record, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f,
        try_cast(regexp_extract(f[8], '^[+-]?\d+$') AS INT) AS release_year
    FROM title_records WHERE raw_record <> ''),
accepted AS (SELECT f[1] AS show_id, * FROM records WHERE len(f) > 11 AND release_year IS NOT NULL),
latest AS (
    SELECT *, try_cast(regexp_extract(f[7], '^\d{4}-\d\d?-\d\d?$') AS DATE) AS added,
           try_cast(regexp_extract(f[10], '\d+') AS INT) AS length
    FROM accepted QUALIFY record_no = max(record_no) OVER (PARTITION BY show_id)),
shows AS (
    SELECT show_id, f[2] AS type, f[3] AS title, strftime(added, '%d') AS date_added_day,
           year(added)::INT AS date_added_year, release_year, f[9] AS rating,
           if(f[2] = 'Movie', length, NULL) AS duration,
           if(f[2] = 'TV Show', length, NULL) AS seasons, f[12] AS description, record_no
    FROM latest),
lists AS (
    SELECT show_id, record_no, release_year,
           unnest(['director', 'cast_member', 'country', 'genre']) AS dimension,
           regexp_split_to_array(unnest([f[4], f[5], f[6], f[11]]), '\s*,\s*') AS names
    FROM accepted),
mentions AS (
    FROM (SELECT * EXCLUDE (names), unnest(names) AS name, generate_subscripts(names, 1) AS place
          FROM lists)
    WHERE name <> '')"""

_LINKS = f"""{MODEL},
entities AS (
    SELECT dimension, lower(name) AS name_key, name AS entity_name,
           row_number() OVER (PARTITION BY dimension ORDER BY record_no, place) AS entity_id
    FROM (FROM mentions QUALIFY
          row_number() OVER (PARTITION BY dimension, lower(name) ORDER BY record_no, place) = 1)),
links AS (
    SELECT DISTINCT m.dimension, show_id, entity_id, entity_name
    FROM mentions m JOIN entities e ON m.dimension = e.dimension AND lower(name) = name_key)"""

CATALOGUE_LOAD = f"WITH {MODEL} SELECT * EXCLUDE (record_no) FROM shows"

CATALOGUE_STREAM_UPSERT = f"WITH {MODEL} SELECT * FROM shows"

CATALOGUE_REJECTS = f"""
WITH {MODEL}
SELECT record_no, if(len(f) < 12, 'too_few_fields', 'bad_release_year') AS reason,
       len(f)::INT AS field_count, raw_record
FROM records ANTI JOIN accepted USING (record_no)
WHERE record_no > (SELECT min(record_no) FROM title_records)
   OR NOT contains(lower(f[1]), 'show_id')"""

CATALOGUE_LINKS = f"WITH {_LINKS} SELECT * FROM links"

CATALOGUE_CASCADE_DELETE = f"""
WITH {_LINKS}
SELECT dimension, show_id, entity_name FROM links
WHERE show_id NOT IN (SELECT show_id FROM shows WHERE date_added_year < 2022)"""

MOVIES_IN_PERIOD = f"""
WITH {MODEL}
SELECT count(*) AS movies FROM shows WHERE type = 'Movie' AND (release_year - 1) // 10 = 199"""

LONGEST_RUNNING_SHOWS = f"""
WITH {_LINKS}
SELECT show_id, title, seasons,
       listagg(entity_name, ', ' ORDER BY entity_name) FILTER (dimension = 'country') AS countries,
       listagg(entity_name, ', ' ORDER BY entity_name) FILTER (dimension = 'genre') AS genres
FROM (FROM shows QUALIFY seasons = max(seasons) OVER ()) LEFT JOIN links USING (show_id)
GROUP BY ALL"""

TOP_CAST_MEMBERS = f"""
WITH {_LINKS}
SELECT row_number() OVER (ORDER BY count(*) DESC, entity_name)::INT AS position,
       entity_name AS cast_member, count(*) AS number_of_titles
FROM links WHERE dimension = 'cast_member' GROUP BY entity_name QUALIFY position <= 10"""

DIRECTORS_IN_OWN_CAST = f"""
WITH {_LINKS}
SELECT title, listagg(DISTINCT d.entity_name, ',' ORDER BY d.entity_name) AS directors
FROM shows JOIN links d USING (show_id) JOIN links c USING (show_id)
WHERE type = 'Movie' AND d.dimension = 'director' AND c.dimension = 'cast_member'
  AND lower(d.entity_name) = lower(c.entity_name)
GROUP BY ALL"""

TITLES_BY_COUNTRY_AND_GENRE = f"""
WITH {_LINKS}
SELECT c.entity_name AS country, g.entity_name AS genre, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) FILTER (type = 'Movie') AS movies,
       count(DISTINCT show_id) FILTER (type = 'TV Show') AS series
FROM shows JOIN links c USING (show_id) JOIN links g USING (show_id)
WHERE c.dimension = 'country' AND g.dimension = 'genre' GROUP BY ALL"""

CATALOGUE_TITLE_CREDITS = f"""
WITH {_LINKS}
SELECT dimension, show_id, type, title, release_year, entity_name
FROM links JOIN shows USING (show_id) WHERE dimension IN ('director', 'cast_member')"""

CATALOGUE_PEOPLE_DIRECTORY = f"""
WITH {MODEL},
named AS (
    SELECT replace(strip_accents(lower(name)), 'ø', 'o') AS search_name, name,
           if(dimension = 'director', show_id, NULL) AS directed,
           if(dimension = 'cast_member', show_id, NULL) AS acted,
           row_number() OVER (ORDER BY record_no, dimension DESC, place) AS met
    FROM mentions WHERE dimension IN ('director', 'cast_member'))
SELECT row_number() OVER (ORDER BY min(met)) AS person_id, search_name,
       arg_min(name, met) AS person_name, count(DISTINCT name) AS spellings,
       count(DISTINCT directed) AS titles_directed, count(DISTINCT acted) AS titles_acted,
       titles_directed + titles_acted - count(DISTINCT coalesce(directed, acted)) AS titles_both
FROM named GROUP BY search_name"""
