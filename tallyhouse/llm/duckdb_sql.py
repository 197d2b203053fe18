"""DuckDB statements that give the same results as the queries of the same name."""

BENCHMARK_CONTAMINATION = r"""
    WITH texts AS (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark),
    worded AS (
        SELECT kind, id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts),
    items AS (
        SELECT id, words, least(len(words), 10) AS width FROM worded
        WHERE kind = 'item' AND len(words) > 0),
    windows AS (
        SELECT id::VARCHAR AS item_id, unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS passage FROM items),
    placed AS (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded WHERE kind = 'document'),
    runs AS (
        SELECT id, place, list(word) OVER (
            PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM placed),
    hits AS (
        SELECT id, item_id, unnest(range(place, place + width)) AS hit
        FROM runs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
        JOIN windows ON passage = array_to_string(words[1:width], ' ')),
    found AS (
        SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
        FROM hits GROUP BY id)
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
        n_hit IS NOT NULL AS contaminated
    FROM worded LEFT JOIN found USING (id) WHERE kind = 'document'
"""

FILTER_INTERACTIONS = r"""
    WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
    beginnings(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter
        FROM beginnings JOIN letters ON NOT contains(filter_order, letter)),
    steps AS (
        SELECT filter_order, strpos(filter_order, letter)::INT AS step, letter
        FROM beginnings JOIN letters ON length(filter_order) = 5),
    texts AS (
        SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
            regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    judged AS (
        SELECT part, concat(
                if(len(words) < 200, 'A', ''),
                if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
                if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
            doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
            doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
        FROM texts),
    outcomes AS (
        SELECT *, contains(failed, letter) AS fails,
            translate(failed, left(filter_order, step - 1), '') = failed AS arrives
        FROM judged, steps),
    counted AS (
        SELECT part, filter_order, step, letter,
            count(*) FILTER (arrives AND NOT fails) AS kept,
            count(*) FILTER (arrives AND fails) AS removed,
            count(*) FILTER (NOT arrives AND fails) AS redundant,
            count(*) FILTER (failed = letter) AS unique_fails,
            count(*) FILTER (arrives AND fails AND good) AS good_lost,
            count(*) FILTER (arrives AND fails AND toxic) AS toxic_lost
        FROM outcomes GROUP BY ALL)
    SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley,
        letter AS "filter"
    FROM counted
"""
