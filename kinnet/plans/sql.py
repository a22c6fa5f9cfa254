"""Reference SQL for the jobs, used by the tests to check the Spark results.

The statements are plain SQL over the input tables registered as views
under their own names. Each states what its job returns, independently of
how the job computes it.
"""

CURRENT = """cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY crawled_at DESC) AS rn
                 FROM product_meta) WHERE rn = 1)"""

LINKS = CURRENT + """,
links AS (
  SELECT DISTINCT src, dst, type FROM (
    SELECT asin AS src, unnest(related.also_viewed) AS dst, 1 AS type FROM cur
    UNION ALL
    SELECT asin AS src, unnest(related.also_bought) AS dst, 0 AS type FROM cur)
  WHERE dst IS NOT NULL AND dst <> src)"""

ISOLATED = """isolated AS (
  SELECT asin FROM cur
  WHERE related IS NULL OR (coalesce(len(related.also_viewed), 0) = 0
                            AND coalesce(len(related.also_bought), 0) = 0))"""

NORMALIZE_CATALOG_SQL = "WITH " + CURRENT + """
SELECT asin, coalesce(brand, '') AS brand, coalesce(price, 0.0) AS price FROM cur"""

RELATED_LISTS_SQL = "WITH " + CURRENT + """
SELECT asin,
       CASE WHEN len(related.also_viewed) > 0 THEN related.also_viewed END AS also_viewed,
       CASE WHEN len(related.also_bought) > 0 THEN related.also_bought END AS also_bought
FROM cur"""

ISOLATED_PRODUCTS_SQL = "WITH " + CURRENT + "," + ISOLATED + " SELECT asin FROM isolated"

CATALOG_TEXT_SQL = "WITH " + CURRENT + """
SELECT asin, text FROM (
  SELECT asin, (CASE WHEN length(coalesce(title, '')) > 0 THEN ' ' || title ELSE '' END)
            || (CASE WHEN length(coalesce(description, '')) > 0 THEN ' ' || description ELSE '' END) AS text
  FROM cur) WHERE length(text) > 0"""

PRODUCT_LINKS_SQL = "WITH " + LINKS + " SELECT src, dst, type FROM links"

DANGLING_LINKS_SQL = "WITH " + LINKS + """
SELECT src, dst, type FROM links WHERE dst NOT IN (SELECT asin FROM product_meta)"""

RECIPROCAL_LINKS_SQL = "WITH " + LINKS + """
SELECT a.src AS asin_a, a.dst AS asin_b,
       bool_or(a.type = 1) AND bool_or(b.type = 1) AS both_substitute
FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
GROUP BY a.src, a.dst"""

LINK_SUMMARY_SQL = "WITH " + LINKS + "," + ISOLATED + """
SELECT (SELECT count(DISTINCT asin) FROM product_meta) AS n_products,
       (SELECT count(*) FROM isolated) AS n_isolated,
       100.0 * (SELECT count(*) FROM isolated) / (SELECT count(DISTINCT asin) FROM product_meta) AS pct_isolated,
       (SELECT count(*) FROM links WHERE type = 1) AS n_substitute,
       (SELECT count(*) FROM links WHERE type = 0) AS n_complement,
       (SELECT count(*) FROM links WHERE dst NOT IN (SELECT asin FROM product_meta)) AS n_dangling"""

LINK_PRICE_DIRECTION_SQL = "WITH " + LINKS + """,
priced AS (
  SELECT l.type, d.price < s.price AS cheaper FROM links l
  JOIN cur s ON s.asin = l.src JOIN cur d ON d.asin = l.dst
  WHERE s.price > 0 AND d.price > 0),
types AS (SELECT 0 AS type UNION ALL SELECT 1)
SELECT t.type, count(p.type) AS n_links, count(p.type) FILTER (WHERE p.cheaper) AS n_dst_cheaper,
       CASE WHEN count(p.type) = 0 THEN NULL
            ELSE (count(p.type) FILTER (WHERE p.cheaper)) / count(p.type) END AS share_dst_cheaper
FROM types t LEFT JOIN priced p ON p.type = t.type GROUP BY t.type"""

REVIEW_TEXT_FRAGMENTS_SQL = """
SELECT asin, review_text AS text FROM product_reviews WHERE review_text IS NOT NULL"""

QA_TEXT_SQL = """
SELECT asin, coalesce(question, '') || ' ' || coalesce(answer, '') AS text FROM product_qa"""

TEXT_FRAGMENTS_SQL = "WITH " + CURRENT + """,
ct AS (
  SELECT asin, text FROM (
    SELECT asin, (CASE WHEN length(coalesce(title, '')) > 0 THEN ' ' || title ELSE '' END)
              || (CASE WHEN length(coalesce(description, '')) > 0 THEN ' ' || description ELSE '' END) AS text
    FROM cur) WHERE length(text) > 0)
SELECT asin, 'catalog' AS source, text FROM ct
UNION ALL SELECT asin, 'review', review_text FROM product_reviews WHERE review_text IS NOT NULL
UNION ALL SELECT asin, 'qa', coalesce(question, '') || ' ' || coalesce(answer, '') FROM product_qa"""

TEXT_WITHOUT_CATALOG_SQL = """
WITH ids AS (SELECT asin FROM product_reviews UNION SELECT asin FROM product_qa)
SELECT i.asin,
       (SELECT count(*) FROM product_reviews r WHERE r.asin = i.asin) AS n_reviews,
       (SELECT count(*) FROM product_qa q WHERE q.asin = i.asin) AS n_questions
FROM ids i WHERE i.asin NOT IN (SELECT asin FROM product_meta)"""

DEDUPE_REVIEWS_SQL = """
SELECT reviewer_id, asin, review_time, review_text, overall, count(*) AS copies
FROM product_reviews
GROUP BY reviewer_id, asin, reviewer_name, helpful_votes, total_votes, review_text, overall,
         summary, review_time"""

UPSERT_PRODUCT_CATALOG_SQL = "WITH " + CURRENT + """
SELECT asin, title, description, brand, price, categories, related, crawled_at FROM cur"""

TRAINING_PAIRS_SQL = "WITH " + LINKS + "," + ISOLATED + """,
hashed AS (
  SELECT asin, ('0x' || substr(md5('42:' || asin), 1, 8))::BIGINT AS h FROM isolated),
nb AS (SELECT CAST(ceil(count(*) / 1024.0) AS BIGINT) AS b FROM isolated),
placed AS (
  SELECT asin, h % (SELECT b FROM nb) AS bucket FROM hashed),
numbered AS (
  SELECT asin, bucket,
         row_number() OVER (PARTITION BY bucket ORDER BY h, asin) - 1 AS pos,
         count(*) OVER (PARTITION BY bucket) AS m
  FROM (SELECT p.asin, p.bucket, hh.h FROM placed p JOIN hashed hh USING (asin))),
unrelated AS (
  SELECT a.asin AS src, b.asin AS dst FROM numbered a
  JOIN numbered b ON a.bucket = b.bucket
  WHERE a.m > 1 AND ((b.pos - a.pos + a.m) % a.m) BETWEEN 1 AND least(64, a.m - 1))
SELECT src, dst, 1 AS related, max(type) AS type FROM links GROUP BY src, dst
UNION ALL
SELECT src, dst, 0, NULL FROM unrelated"""

VALID_LINES = r"""valid AS (
  SELECT line_id, kind,
         regexp_extract(t, p, 1) AS src, regexp_extract(t, p, 2) AS dst,
         TRY_CAST(regexp_extract(t, p, 3) AS DOUBLE) AS value
  FROM (SELECT line_id, kind, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t,
               CASE WHEN kind = 'relation'
                    THEN '^\(u?''([^''"]+)'', u?''([^''"]+)'', ([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)\)$'
                    ELSE '^\(u?''([^''"]+)'', u?''([^''"]+)'', ([01])\)$' END AS p
        FROM scored_lines)
  WHERE regexp_full_match(t, p) AND kind IN ('relation', 'type')),
edges AS (
  SELECT w.src, w.dst, w.weight, CAST(t.type AS INTEGER) AS type
  FROM (SELECT src, dst, max(value) AS weight FROM valid WHERE kind = 'relation' GROUP BY src, dst) w
  JOIN (SELECT src, dst, max(value) AS type FROM valid WHERE kind = 'type' GROUP BY src, dst) t
  USING (src, dst))"""

PARSE_SCORED_LINES_SQL = "WITH " + VALID_LINES + """
SELECT line_id, kind, src, dst, value FROM valid WHERE isfinite(value)"""

BUILD_PRODUCT_GRAPH_SQL = "WITH " + VALID_LINES + " SELECT src, dst, weight, type FROM edges"

SEARCH_RELATED_PRODUCTS_FOR_IDS_SQL = "WITH " + VALID_LINES + """
SELECT i.product_id, e.dst, e.weight, e.type,
       CASE e.type WHEN 0 THEN 'complementry' WHEN 1 THEN 'supplementry' END AS relation,
       CASE WHEN e.dst IS NOT NULL THEN
         row_number() OVER (PARTITION BY i.product_id ORDER BY e.weight DESC, e.dst) END AS rank
FROM (SELECT DISTINCT product_id FROM search_ids) i LEFT JOIN edges e ON e.src = i.product_id"""

RECOMMEND_FOR_REVIEWERS_SQL = "WITH " + VALID_LINES + """,
own AS (SELECT DISTINCT reviewer_id, asin FROM product_reviews),
paths AS (
  SELECT o.reviewer_id, e.dst, e.weight AS score, e.type, e.src AS via,
         row_number() OVER (PARTITION BY o.reviewer_id, e.dst ORDER BY e.weight DESC, e.src) AS place
  FROM own o JOIN edges e ON e.src = o.asin
  WHERE NOT EXISTS (SELECT 1 FROM own k WHERE k.reviewer_id = o.reviewer_id AND k.asin = e.dst)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reviewer_id ORDER BY score DESC, dst) AS rank FROM paths WHERE place = 1)
SELECT reviewer_id, dst, score, type, via, rank FROM ranked WHERE rank <= 10"""

EDGE_COUNTS_SQL = "WITH " + VALID_LINES + """,
kinds AS (SELECT 'relation' AS kind UNION ALL SELECT 'type')
SELECT k.kind,
       (SELECT count(*) FROM scored_lines s WHERE s.kind = k.kind) AS n_lines,
       (SELECT count(*) FROM valid v WHERE v.kind = k.kind) AS n_valid
FROM kinds k"""

LABEL_RELATION_SQL = "WITH " + VALID_LINES + """
SELECT w.src, w.dst, w.weight, CAST(t.type AS INTEGER) AS type,
       CASE WHEN t.type IS NULL THEN 'Type of relation is N/A'
            WHEN t.type = 0 THEN 'complementry' ELSE 'supplementry' END AS relation
FROM (SELECT src, dst, max(value) AS weight FROM valid WHERE kind = 'relation' GROUP BY src, dst) w
LEFT JOIN (SELECT src, dst, max(value) AS type FROM valid WHERE kind = 'type' GROUP BY src, dst) t
USING (src, dst)"""

RELATED_PAIRS_SQL = "WITH " + VALID_LINES + """
SELECT src, dst, value AS weight FROM valid WHERE kind = 'relation' AND value > 0.2"""

STRONG_EDGES_SQL = "WITH " + VALID_LINES + " SELECT src, dst, weight, type FROM edges WHERE weight >= 0.7"

PRODUCTS_WITHOUT_RESULTS_SQL = "WITH " + VALID_LINES + """
SELECT DISTINCT asin FROM product_meta WHERE asin NOT IN (SELECT src FROM edges)"""

RANK_RELATED_TOP_K_SQL = "WITH " + VALID_LINES + """
SELECT * FROM (
  SELECT src, dst, weight, type,
         CAST(row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst) AS INTEGER) AS rank
  FROM edges) WHERE rank <= 5"""

GRAPH_TRIPLETS_SQL = "WITH " + CURRENT + "," + VALID_LINES + """
SELECT e.src, e.dst, e.weight, e.type, s.title AS src_title, s.brand AS src_brand, s.price AS src_price,
       d.title AS dst_title, d.brand AS dst_brand, d.price AS dst_price
FROM edges e LEFT JOIN cur s ON s.asin = e.src LEFT JOIN cur d ON d.asin = e.dst"""

TWO_HOP_RECOMMENDATIONS_SQL = "WITH " + VALID_LINES + """,
paths AS (
  SELECT a.src, b.dst, a.dst AS mid, a.weight * b.weight AS score
  FROM edges a JOIN edges b ON a.dst = b.src
  WHERE a.src <> b.dst AND (a.src, b.dst) NOT IN (SELECT (src, dst) FROM edges))
SELECT src, dst, score, via FROM (
  SELECT src, dst, score, mid AS via,
         row_number() OVER (PARTITION BY src, dst ORDER BY score DESC, mid) AS rn
  FROM paths) WHERE rn = 1"""

FEATURES_U = ", ".join(f"coalesce(f_{i}, 0.0)" for i in range(9))
FEATURES_D = FEATURES_U + ", coalesce(brand, 0.0), coalesce(price, 0.0)"

READ_PAIR_EXAMPLES_SQL = f"""
SELECT task, view, coalesce(asin_1, '') AS asin_1, coalesce(asin_2, '') AS asin_2, relation AS label,
       CASE WHEN view = 'directed' THEN [{FEATURES_D}] ELSE [{FEATURES_U}] END AS features
FROM pair_examples"""

ALIGN_PAIR_FEATURES_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM pair_examples WHERE asin_2 IS NOT NULL)
SELECT u.task, u.asin_1, u.asin_2, u.relation AS label, u.undirected, d.directed
FROM (SELECT task, asin_1, asin_2, relation, [{FEATURES_U}] AS undirected
      FROM rows WHERE view = 'undirected') u
JOIN (SELECT task, asin_1, asin_2, [{FEATURES_D}] AS directed
      FROM rows WHERE view = 'directed') d
ON u.task = d.task AND u.asin_1 = d.asin_1 AND u.asin_2 = d.asin_2"""

PAIR_LIKELIHOOD_SQL = """
SELECT coalesce(asin_1, '') AS asin_1, coalesce(asin_2, '') AS asin_2,
       """ + " * ".join(f"coalesce(f_{i}, 0.0)" for i in range(9)) + """ AS likelihood
FROM (SELECT DISTINCT * FROM pair_examples WHERE task = 'type' AND view = 'undirected')"""

DOCUMENTS = CURRENT + r""",
frags AS (
  SELECT asin, 0 AS r, text FROM (
    SELECT asin, (CASE WHEN length(coalesce(title, '')) > 0 THEN ' ' || title ELSE '' END)
              || (CASE WHEN length(coalesce(description, '')) > 0 THEN ' ' || description ELSE '' END) AS text
    FROM cur) WHERE length(text) > 0
  UNION ALL SELECT asin, 1, review_text FROM product_reviews WHERE review_text IS NOT NULL
  UNION ALL SELECT asin, 2, coalesce(question, '') || ' ' || coalesce(answer, '') FROM product_qa),
docs AS (
  SELECT asin, string_agg(text, ' ' ORDER BY r, text) AS document, count(*) AS n_fragments
  FROM frags GROUP BY asin)"""

BUILD_PRODUCT_DOCUMENTS_SQL = "WITH " + DOCUMENTS + r"""
SELECT asin, document, n_fragments FROM docs
WHERE NOT regexp_full_match(document, '[ \t\r\n]*')"""

TOKENIZE_DOCUMENTS_SQL = "WITH " + DOCUMENTS + r"""
SELECT asin, regexp_extract_all(lower(document), '[\p{L}\p{N}]+') AS tokens FROM docs
WHERE NOT regexp_full_match(document, '[ \t\r\n]*')"""
