"""Reference SQL for the deterministic queries, written for DuckDB.

Each constant states, over the same tables registered as views under their
names, what one query must return.  The tests run the query and the SQL on
small data and compare the rows; the SQL is a specification, not an
execution path.
"""

# Split label as the jobs read it: surrounding ASCII white space removed, lower-cased.
_SPLIT = r"lower(regexp_replace(dataset, '^[ \t\n\r\x0B\x0C]+|[ \t\n\r\x0B\x0C]+$', '', 'g'))"

LINK_VERTICES = """
SELECT DISTINCT id FROM (
  SELECT src AS id FROM links WHERE dst IS NOT NULL
  UNION ALL SELECT dst FROM links WHERE dst IS NOT NULL)
"""

OUT_DEGREES = """
WITH v AS (SELECT src AS id FROM links WHERE dst IS NOT NULL
           UNION SELECT dst FROM links WHERE dst IS NOT NULL)
SELECT v.id, count(l.src) AS out_degree
FROM v LEFT JOIN (SELECT src FROM links WHERE dst IS NOT NULL) l ON l.src = v.id
GROUP BY v.id
"""

IN_DEGREES = """
SELECT dst AS id, count(*) AS in_degree FROM links WHERE dst IS NOT NULL GROUP BY dst
"""

DANGLING_PAGES = """
SELECT dst AS id, count(*) AS in_degree FROM links
WHERE dst IS NOT NULL
  AND dst NOT IN (SELECT src FROM links WHERE dst IS NOT NULL)
GROUP BY dst
"""

TRANSITION_WEIGHTS = """
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
     d AS (SELECT src, count(*) AS n FROM e GROUP BY src)
SELECT e.src, e.dst, 1.0::DOUBLE / d.n AS weight FROM e JOIN d USING (src)
"""

LINK_GRAPH_SUMMARY = """
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
     v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT
  (SELECT count(*) FROM links) AS rows,
  (SELECT count(*) FROM links WHERE dst IS NULL) AS unresolved,
  (SELECT count(*) FROM e) AS edges,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
  (SELECT count(*) FROM e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM v) AS vertices,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM e)) AS dangling,
  (SELECT count(*) FROM links) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, seen_at FROM links)) AS repeated_rows
"""

OUT_DEGREE_DISTRIBUTION = f"""
SELECT out_degree, count(*) AS vertices FROM ({OUT_DEGREES}) GROUP BY out_degree
"""

TOP_LINKED_PAGES = f"""
SELECT row_number() OVER (ORDER BY in_degree DESC, id ASC) AS position, id, in_degree
FROM ({IN_DEGREES}) ORDER BY in_degree DESC, id ASC LIMIT 100
"""

PAGERANK_STEP = """
WITH e AS (SELECT src, dst FROM links WHERE dst IS NOT NULL),
     v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
     d AS (SELECT src, count(*) AS n FROM e GROUP BY src),
     m AS (SELECT e.dst AS id, sum(1.0::DOUBLE / d.n) AS s FROM e JOIN d USING (src) GROUP BY e.dst)
SELECT v.id, 0.85 * coalesce(m.s, 0.0) + 0.15 AS value FROM v LEFT JOIN m USING (id)
"""

NORMALIZE_RANKS = f"""
WITH s AS ({PAGERANK_STEP})
SELECT id, value / (SELECT sum(value) FROM s) AS rank FROM s
"""

CURRENT_RATINGS = f"""
WITH r AS (SELECT *, {_SPLIT} AS split FROM ratings),
     ranked AS (
       SELECT *, row_number() OVER (
                   PARTITION BY src, dst
                   ORDER BY rated_at DESC NULLS LAST, received_at DESC, weight DESC NULLS LAST, split ASC) AS rn,
              count(*) OVER (PARTITION BY src, dst) AS versions
       FROM r)
SELECT src, dst, weight, rated_at, received_at, split AS dataset, versions FROM ranked WHERE rn = 1
"""

DEDUPE_RATING_DELIVERIES = """
SELECT src, dst, weight, rated_at, received_at, dataset, count(*) AS copies
FROM ratings GROUP BY ALL
"""

RATING_MATRIX_SUMMARY = f"""
WITH r AS (SELECT src, dst, weight, {_SPLIT} AS dataset FROM ratings)
SELECT dataset, count(*) AS rows, count(*) FILTER (WHERE weight IS NULL) AS null_weight,
       count(DISTINCT (src, dst)) AS cells, count(DISTINCT src) AS users, count(DISTINCT dst) AS items,
       count(DISTINCT (src, dst))::DOUBLE / (count(DISTINCT src)::DOUBLE * count(DISTINCT dst)::DOUBLE) AS density
FROM r GROUP BY dataset
"""

ITEM_RATING_STATS = """
SELECT dst AS id, count(*) AS ratings, count(DISTINCT src) AS raters, avg(weight) AS mean_weight,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM ratings GROUP BY dst
"""

USER_RATING_STATS = f"""
SELECT src AS id, count(*) AS ratings, count(DISTINCT dst) AS items, avg(weight) AS mean_weight,
       count(*) FILTER (WHERE {_SPLIT} = 'train') AS train_rows
FROM ratings GROUP BY src
"""

LATE_RATING_REPORT = """
SELECT DATE '1970-01-01' + (epoch_us(received_at) // 86400000000)::INTEGER AS day, count(*) AS rows,
       count(*) FILTER (WHERE rated_at IS NULL) AS undated,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(rated_at) > 86400000000) AS late,
       floor(max(epoch_us(received_at) - epoch_us(rated_at)) / 1000000)::BIGINT AS max_delay_seconds
FROM ratings GROUP BY 1
"""

GLOBAL_MEAN_BASELINE = f"""
WITH r AS (SELECT weight, {_SPLIT} AS split FROM ratings WHERE weight IS NOT NULL),
     m AS (SELECT avg(weight) AS train_mean FROM r WHERE split = 'train')
SELECT m.train_mean, count(t.weight) AS n_test,
       sqrt(avg((m.train_mean - t.weight) * (m.train_mean - t.weight))) AS rmse
FROM m LEFT JOIN (SELECT weight FROM r WHERE split = 'test') t ON TRUE
GROUP BY m.train_mean
"""

LINEITEM_RATINGS = """
SELECT o_custkey + 1 AS src, -(l_partkey + 1) AS dst, avg(l_quantity) / 50 AS weight,
       (o_custkey * 31 + l_partkey) % 5 = 0 AS is_test
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
GROUP BY o_custkey, l_partkey
"""

INIT_FACTORS = f"""
WITH c AS (SELECT src, dst FROM ratings WHERE {_SPLIT} = 'train' AND weight IS NOT NULL),
     v AS (SELECT src AS id FROM c UNION SELECT dst FROM c)
SELECT id, list_transform(range(20),
         lambda k: (('0x' || substr(md5('42:' || id::VARCHAR || ':' || k::VARCHAR), 1, 8))::UBIGINT)::DOUBLE / 4294967296.0
       ) AS features
FROM v
"""

CO_RATED_ITEMS = """
WITH r AS (SELECT DISTINCT src, dst FROM ratings WHERE src > 0 AND dst IS NOT NULL),
     n AS (SELECT dst, count(*) AS raters FROM r GROUP BY dst),
     c AS (SELECT a.dst AS id, b.dst AS neighbor, count(*) AS common
           FROM r a JOIN r b ON a.src = b.src AND a.dst <> b.dst GROUP BY ALL),
     s AS (SELECT id, neighbor, common, common / (x.raters + y.raters - common) AS similarity
           FROM c JOIN n x ON x.dst = id JOIN n y ON y.dst = neighbor),
     p AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, common DESC, neighbor DESC) AS position FROM s)
SELECT id, position, neighbor, common, similarity FROM p WHERE position <= 10
"""

QUERIES = {
    "link_vertices": LINK_VERTICES,
    "out_degrees": OUT_DEGREES,
    "in_degrees": IN_DEGREES,
    "dangling_pages": DANGLING_PAGES,
    "transition_weights": TRANSITION_WEIGHTS,
    "link_graph_summary": LINK_GRAPH_SUMMARY,
    "out_degree_distribution": OUT_DEGREE_DISTRIBUTION,
    "top_linked_pages": TOP_LINKED_PAGES,
    "pagerank_step": PAGERANK_STEP,
    "normalize_ranks": NORMALIZE_RANKS,
    "current_ratings": CURRENT_RATINGS,
    "dedupe_rating_deliveries": DEDUPE_RATING_DELIVERIES,
    "rating_matrix_summary": RATING_MATRIX_SUMMARY,
    "item_rating_stats": ITEM_RATING_STATS,
    "user_rating_stats": USER_RATING_STATS,
    "late_rating_report": LATE_RATING_REPORT,
    "co_rated_items": CO_RATED_ITEMS,
}
