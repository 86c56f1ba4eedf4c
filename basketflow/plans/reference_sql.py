"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result over the raw tables registered as
views under their table names. The tests run both and compare the rows. The
statements share a prelude that validates and normalises the purchase log the
same way ``sources.purchases.clean_purchases`` does: ``_row`` is file order.
"""

# Valid purchases with parsed date, padded article id, week and file order.
PURCHASES = r"""
WITH raw AS (
    SELECT *, row_number() OVER () AS _row FROM transactions_train
), purchases AS (
    SELECT TRY_CAST(regexp_extract(t_dat, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1) AS DATE) AS t_dat,
           customer_id,
           CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END AS article_id,
           price, sales_channel_id, _row
    FROM raw
    WHERE TRY_CAST(regexp_extract(t_dat, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1) AS DATE) IS NOT NULL
      AND customer_id IS NOT NULL AND length(customer_id) > 0
      AND article_id IS NOT NULL AND length(trim(article_id)) > 0
), p AS (
    SELECT *, CAST(floor(date_diff('day', t_dat, DATE '2020-09-29') / 7) AS INTEGER) AS week FROM purchases
), history AS (
    SELECT * FROM p WHERE t_dat < DATE '2020-09-16'
), targets AS (
    SELECT DISTINCT c.customer_id FROM customers c
    WHERE c.customer_id IN (SELECT customer_id FROM sample_submission)
       OR NOT EXISTS (SELECT 1 FROM sample_submission)
), age_groups AS (
    SELECT customer_id,
           CASE WHEN coalesce(age, 0) > -1 AND coalesce(age, 0) <= 19 THEN 0
                WHEN coalesce(age, 0) <= 29 AND coalesce(age, 0) > 19 THEN 1
                WHEN coalesce(age, 0) <= 39 AND coalesce(age, 0) > 29 THEN 2
                WHEN coalesce(age, 0) <= 49 AND coalesce(age, 0) > 39 THEN 3
                WHEN coalesce(age, 0) <= 59 AND coalesce(age, 0) > 49 THEN 4
                WHEN coalesce(age, 0) <= 69 AND coalesce(age, 0) > 59 THEN 5
                WHEN coalesce(age, 0) <= 119 AND coalesce(age, 0) > 69 THEN 6 END AS age_bin
    FROM customers
), decay AS (
    SELECT article_id, t_dat, n, gap, period,
           greatest(0.0, 25000.0 / sqrt(greatest(gap, 1)) + 150000.0 * exp(-0.2 * greatest(gap, 1)) - 1000.0)
             * coalesce(p0_rows * 1.0 / period_rows, 0.0) AS value
    FROM (
        SELECT d.*, pp.period_rows, p0.period_rows AS p0_rows
        FROM (SELECT article_id, t_dat, count(*) AS n,
                     date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) AS gap,
                     CAST(floor(date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) / 7) AS BIGINT) AS period
              FROM history GROUP BY article_id, t_dat) d
        JOIN (SELECT article_id, CAST(floor(date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) / 7) AS BIGINT) AS period,
                     count(*) AS period_rows FROM history GROUP BY 1, 2) pp USING (article_id, period)
        LEFT JOIN (SELECT article_id, count(*) AS period_rows FROM history
                   WHERE date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) < 7 GROUP BY 1) p0 USING (article_id)
    )
)
"""

ORDER_HISTORY = PURCHASES + """
, pairs AS (SELECT customer_id, article_id, max(t_dat) AS last_t FROM history GROUP BY 1, 2)
, g AS (SELECT *, date_diff('day', last_t, max(last_t) OVER (PARTITION BY customer_id)) AS gap FROM pairs)
SELECT customer_id, article_id, 'OrderHistory_1' AS method, CAST(0 - gap AS DOUBLE) AS score FROM g WHERE gap < 7
"""

ORDER_HISTORY_DECAY = PURCHASES + """
SELECT customer_id, article_id, 'OrderHistoryDecay_1' AS method, score FROM (
    SELECT h.customer_id, h.article_id, sum(d.value) AS score
    FROM history h JOIN decay d USING (article_id, t_dat)
    GROUP BY 1, 2) WHERE score > 150
"""

ITEM_PAIR = PURCHASES + """
, pairs AS (SELECT DISTINCT customer_id, article_id FROM history)
, co AS (SELECT a.article_id AS i, b.article_id AS j, count(*) AS co
         FROM pairs a JOIN pairs b USING (customer_id) WHERE a.article_id <> b.article_id GROUP BY 1, 2)
, partner AS (SELECT i, j, co FROM (SELECT *, row_number() OVER (PARTITION BY i ORDER BY co DESC, j) AS rn FROM co) WHERE rn = 1)
SELECT p.customer_id, partner.j AS article_id, 'ItemPairRetrieve_1' AS method, CAST(max(partner.co) AS DOUBLE) AS score
FROM pairs p JOIN partner ON p.article_id = partner.i GROUP BY 1, 2
"""

ITEM_POOL = PURCHASES + """
, c AS (SELECT article_id, count(*) AS n_rows FROM history
        WHERE t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 5 DAY GROUP BY 1)
SELECT article_id, n_rows, CAST(rn AS INTEGER) AS pool_rank FROM (
    SELECT *, row_number() OVER (ORDER BY n_rows DESC, article_id) AS rn FROM c) WHERE rn <= 1000
"""

POPULAR = PURCHASES + """
, recent AS (SELECT * FROM history WHERE t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY)
, top AS (SELECT article_id, count(DISTINCT customer_id) AS score FROM recent GROUP BY 1 ORDER BY score DESC, article_id LIMIT 12)
SELECT t.customer_id, top.article_id, 'TimeHistory_1' AS method, CAST(top.score AS DOUBLE) AS score FROM targets t, top
"""

POPULAR_DECAY = PURCHASES + """
, top AS (SELECT article_id, sum(value * n) AS score FROM decay GROUP BY 1 ORDER BY score DESC, article_id LIMIT 12)
SELECT t.customer_id, top.article_id, 'TimeHistoryDecay_1' AS method, top.score FROM targets t, top
"""

SALE_TREND = PURCHASES + """
, c AS (SELECT article_id,
               count(*) FILTER (WHERE date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) <= 6) AS cur,
               count(*) FILTER (WHERE date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) BETWEEN 7 AND 13) AS prev
        FROM history GROUP BY 1)
, top AS (SELECT article_id, cur, (cur - prev) * 1.0 / prev AS score FROM c
          WHERE cur > 0 AND prev > 0 AND (cur - prev) * 1.0 / prev > 0.8
          ORDER BY cur DESC, score DESC, article_id LIMIT 12)
SELECT t.customer_id, top.article_id, 'SaleTrend_1' AS method, top.score FROM targets t, top
"""

GROUP_POPULAR = PURCHASES + """
, g AS (SELECT * FROM age_groups WHERE age_bin IS NOT NULL)
, c AS (SELECT g.age_bin, h.article_id, count(DISTINCT h.customer_id) AS score
        FROM history h JOIN g USING (customer_id) GROUP BY 1, 2)
, top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY age_bin ORDER BY score DESC, article_id) AS rn FROM c) WHERE rn <= 12)
SELECT t.customer_id, top.article_id, 'UGTimeHistory_1' AS method, CAST(top.score AS DOUBLE) AS score
FROM targets t JOIN g USING (customer_id) JOIN top USING (age_bin)
"""

GROUP_SALE_TREND = PURCHASES + """
, g AS (SELECT * FROM age_groups WHERE age_bin IS NOT NULL)
, c AS (SELECT g.age_bin, h.article_id,
               count(*) FILTER (WHERE date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) <= 6) AS cur,
               count(*) FILTER (WHERE date_diff('day', t_dat, (SELECT max(t_dat) FROM history)) BETWEEN 7 AND 13) AS prev
        FROM history h JOIN g USING (customer_id) GROUP BY 1, 2)
, s AS (SELECT *, (cur - prev) * 1.0 / (prev + 1) AS score FROM c WHERE cur > 0 AND prev > 0)
, top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY age_bin ORDER BY cur DESC, score DESC, article_id) AS rn
                         FROM s WHERE score > 0.8) WHERE rn <= 12)
SELECT t.customer_id, top.article_id, 'UGSaleTrend_1' AS method, top.score
FROM targets t JOIN g USING (customer_id) JOIN top USING (age_bin)
"""

OUT_OF_STOCK = PURCHASES + """
, c AS (SELECT article_id,
               count(*) FILTER (WHERE strftime(t_dat, '%Y-%m') = '2020-08') AS aug_rows,
               count(*) FILTER (WHERE strftime(t_dat, '%Y-%m') = '2020-09') AS sep_rows
        FROM history WHERE t_dat >= DATE '2020-08-01' GROUP BY 1)
SELECT * FROM c WHERE sep_rows = 0 OR (aug_rows > 0 AND (sep_rows - aug_rows) * 1.0 / aug_rows < -0.8)
"""

TRAILING_WINDOW = PURCHASES + """
SELECT t_dat, customer_id, article_id, price, sales_channel_id FROM history
WHERE t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY
"""

WEEK_CALENDAR = PURCHASES + """
, weeks AS (SELECT CAST(range AS INTEGER) AS week FROM range(0, (SELECT greatest(max(week), 0) FROM p) + 1))
SELECT w.week, CAST(DATE '2020-09-29' - INTERVAL (7 * w.week + 6) DAY AS DATE) AS week_start,
       CAST(DATE '2020-09-29' - INTERVAL (7 * w.week - 1) DAY AS DATE) AS week_end,
       coalesce(c.n, 0) AS n_rows
FROM weeks w LEFT JOIN (SELECT week, count(*) AS n FROM p GROUP BY 1) c USING (week)
"""

TEMPORAL_SPLIT = PURCHASES + """
SELECT customer_id, list(article_id ORDER BY t_dat, _row) AS labels
FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23' GROUP BY 1
"""

AGE_BINS = PURCHASES + """
SELECT customer_id, age_bin FROM age_groups
"""

TARGET_USERS = PURCHASES + """
SELECT customer_id, CAST(idx AS INTEGER) AS customer_idx FROM (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS idx FROM (SELECT DISTINCT customer_id FROM customers))
WHERE customer_id IN (SELECT customer_id FROM targets)
"""

ENCODE_IDS = PURCHASES + """
, cmap AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS customer_idx
           FROM (SELECT DISTINCT customer_id FROM customers))
, amap AS (SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) AS INTEGER) AS article_idx
           FROM (SELECT DISTINCT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0')
                                      ELSE trim(article_id) END AS article_id FROM articles))
SELECT pr.customer_id, pr.article_id, cmap.customer_idx, amap.article_idx, pr.n_rows
FROM (SELECT customer_id, article_id, count(*) AS n_rows FROM p GROUP BY 1, 2) pr
LEFT JOIN cmap USING (customer_id) LEFT JOIN amap USING (article_id)
"""

PURCHASE_ABILITY = PURCHASES + """
, m AS (SELECT customer_id, avg(price) AS mean_price FROM history WHERE price IS NOT NULL
        AND customer_id IN (SELECT customer_id FROM customers) GROUP BY 1)
, e AS (SELECT quantile_cont(mean_price, [0.2, 0.4, 0.6, 0.8]) AS q FROM m)
SELECT c.customer_id,
       CASE WHEN m.mean_price IS NULL THEN NULL ELSE CAST(
           (CASE WHEN e.q[1] < m.mean_price THEN 1 ELSE 0 END) + (CASE WHEN e.q[2] < m.mean_price THEN 1 ELSE 0 END) +
           (CASE WHEN e.q[3] < m.mean_price THEN 1 ELSE 0 END) + (CASE WHEN e.q[4] < m.mean_price THEN 1 ELSE 0 END) AS INTEGER) END
         AS purchase_ability
FROM customers c LEFT JOIN m USING (customer_id) CROSS JOIN e
"""


def _horner_sql(coeffs, x: str) -> str:
    acc = repr(coeffs[0])
    for c in coeffs[1:]:
        acc = f"({acc}) * {x} + {c!r}"
    return acc


def _inverse_normal_sql(p: str) -> str:
    from basketflow.functions.stats import ACKLAM_A, ACKLAM_B, ACKLAM_C, ACKLAM_D, ACKLAM_LOW

    qt = f"sqrt(-2.0 * ln({p}))"
    qh = f"sqrt(-2.0 * ln(1.0 - {p}))"
    r = f"(({p}) - 0.5) * (({p}) - 0.5)"
    low = f"({_horner_sql(ACKLAM_C, qt)}) / (({_horner_sql(ACKLAM_D, qt)}) * {qt} + 1.0)"
    mid = f"({_horner_sql(ACKLAM_A, r)}) * (({p}) - 0.5) / (({_horner_sql(ACKLAM_B, r)}) * {r} + 1.0)"
    high = f"-(({_horner_sql(ACKLAM_C, qh)}) / (({_horner_sql(ACKLAM_D, qh)}) * {qh} + 1.0))"
    return f"CASE WHEN {p} < {ACKLAM_LOW} THEN {low} WHEN {p} <= {1 - ACKLAM_LOW} THEN {mid} ELSE {high} END"


# The four default rules on the history, in rule order.
_STANDARD_RULES = """
, r_oh AS (
    SELECT customer_id, article_id, 'OrderHistory_1' AS method, CAST(0 - gap AS DOUBLE) AS score FROM (
        SELECT *, date_diff('day', last_t, max(last_t) OVER (PARTITION BY customer_id)) AS gap
        FROM (SELECT customer_id, article_id, max(t_dat) AS last_t FROM history GROUP BY 1, 2)) WHERE gap < 7
), r_ohd AS (
    SELECT customer_id, article_id, 'OrderHistoryDecay_1' AS method, score FROM (
        SELECT h.customer_id, h.article_id, sum(d.value) AS score
        FROM history h JOIN decay d USING (article_id, t_dat) GROUP BY 1, 2) WHERE score > 150
), hp AS (SELECT DISTINCT customer_id, article_id FROM history
), co AS (SELECT a.article_id AS i, b.article_id AS j, count(*) AS co
          FROM hp a JOIN hp b USING (customer_id) WHERE a.article_id <> b.article_id GROUP BY 1, 2
), partner AS (SELECT i, j, co FROM (SELECT *, row_number() OVER (PARTITION BY i ORDER BY co DESC, j) AS rn FROM co) WHERE rn = 1
), r_ip AS (
    SELECT hp.customer_id, partner.j AS article_id, 'ItemPairRetrieve_1' AS method, CAST(max(partner.co) AS DOUBLE) AS score
    FROM hp JOIN partner ON hp.article_id = partner.i GROUP BY 1, 2
), top_pop AS (
    SELECT article_id, count(DISTINCT customer_id) AS score FROM history
    WHERE t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY GROUP BY 1 ORDER BY score DESC, article_id LIMIT 12
), r_pop AS (
    SELECT t.customer_id, top_pop.article_id, 'TimeHistory_1' AS method, CAST(top_pop.score AS DOUBLE) AS score FROM targets t, top_pop
), labels AS (
    SELECT DISTINCT customer_id, article_id FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23'
)
"""

_DECAY_AND_POPULAR = _STANDARD_RULES + """
, rows AS (SELECT * FROM r_ohd UNION ALL SELECT * FROM r_pop)
"""

QUANTILE_NORMALIZE = PURCHASES + _DECAY_AND_POPULAR + f"""
, ranked AS (
    SELECT *, (rank() OVER (PARTITION BY method ORDER BY score) + (count(*) OVER (PARTITION BY method, score) - 1) / 2.0) AS r,
           count(*) OVER (PARTITION BY method) AS n FROM rows
), q AS (
    SELECT *, least(greatest(CASE WHEN n = 1 THEN 0.5 ELSE (r - 1) / (n - 1) END, 1e-7), 1 - 1e-7) AS qq FROM ranked
)
SELECT customer_id, article_id, method, {_inverse_normal_sql('qq')} AS score FROM q
"""

MINMAX_NORMALIZE = PURCHASES + _DECAY_AND_POPULAR + """
SELECT customer_id, article_id, method,
       CASE WHEN max(score) OVER (PARTITION BY method) > min(score) OVER (PARTITION BY method)
            THEN (score - min(score) OVER (PARTITION BY method)) / (max(score) OVER (PARTITION BY method) - min(score) OVER (PARTITION BY method))
            ELSE 0.0 END AS score
FROM rows
"""

_OUT_OF_STOCK = """
, oos AS (
    SELECT article_id FROM (
        SELECT article_id,
               count(*) FILTER (WHERE strftime(t_dat, '%Y-%m') = '2020-08') AS aug_rows,
               count(*) FILTER (WHERE strftime(t_dat, '%Y-%m') = '2020-09') AS sep_rows
        FROM history WHERE t_dat >= DATE '2020-08-01' GROUP BY 1)
    WHERE sep_rows = 0 OR (aug_rows > 0 AND (sep_rows - aug_rows) * 1.0 / aug_rows < -0.8)
)
"""

EXCLUDE_ITEMS = QUANTILE_NORMALIZE.replace(
    "SELECT customer_id, article_id, method, CASE", _OUT_OF_STOCK + "SELECT customer_id, article_id, method, CASE", 1
).rstrip() + "\nWHERE article_id NOT IN (SELECT article_id FROM oos)\n"

POSITIVE_RATE = PURCHASES + _STANDARD_RULES + """
, rows AS (SELECT * FROM r_oh UNION ALL SELECT * FROM r_ohd UNION ALL SELECT * FROM r_ip UNION ALL SELECT * FROM r_pop)
, m AS (SELECT r.*, l.article_id IS NOT NULL AS pos, r.customer_id IN (SELECT customer_id FROM labels) AS lc
        FROM rows r LEFT JOIN labels l USING (customer_id, article_id))
SELECT method, count(*) FILTER (WHERE lc) AS n_rows, count(*) FILTER (WHERE lc AND pos) AS n_positive,
       CASE WHEN count(*) FILTER (WHERE lc) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE lc AND pos)) * 1.0 / count(*) FILTER (WHERE lc) END AS positive_rate
FROM m GROUP BY method
"""

_UNION_FOUR = """
, u AS (SELECT *, 0 AS idx FROM r_oh UNION ALL SELECT *, 1 FROM r_ohd UNION ALL SELECT *, 2 FROM r_ip UNION ALL SELECT *, 3 FROM r_pop)
, ml AS (SELECT customer_id, article_id, list(method ORDER BY idx) AS source_methods
         FROM (SELECT customer_id, article_id, method, min(idx) AS idx FROM u GROUP BY 1, 2, 3) GROUP BY 1, 2)
"""

MERGE_BEST_SCORE = PURCHASES + _STANDARD_RULES + _UNION_FOUR + """
SELECT customer_id, article_id, arg_max(method, (score, -idx)) AS source_method, max(score) AS source_score,
       any_value(ml.source_methods) AS source_methods
FROM u JOIN ml USING (customer_id, article_id) GROUP BY 1, 2
"""

MERGE_SUM_SCORES = PURCHASES + _STANDARD_RULES + _UNION_FOUR + """
SELECT customer_id, article_id, 'ensemble' AS source_method, sum(score) AS source_score,
       any_value(ml.source_methods) AS source_methods
FROM u JOIN ml USING (customer_id, article_id) GROUP BY 1, 2
"""

TOPK_PER_USER = MERGE_BEST_SCORE.replace("SELECT customer_id, article_id, arg_max", ", m AS (SELECT customer_id, article_id, arg_max", 1) + """)
SELECT customer_id, article_id, source_method, source_score, CAST(rn AS INTEGER) AS source_rank FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY source_score DESC, article_id) AS rn FROM m) WHERE rn <= 5
"""

MAP_AT_K = PURCHASES + """
, actual AS (SELECT customer_id, list(article_id ORDER BY t_dat, _row) AS a
             FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23' GROUP BY 1)
, last AS (SELECT customer_id, article_id, max(t_dat) AS lt FROM history GROUP BY 1, 2)
, pred AS (SELECT customer_id, article_id, row_number() OVER (PARTITION BY customer_id ORDER BY lt DESC, article_id) AS pos FROM last)
, hits AS (SELECT a.customer_id, pr.pos, list_contains(a.a, pr.article_id) AS hit
           FROM actual a JOIN pred pr USING (customer_id) WHERE pr.pos <= 12)
, prec AS (SELECT customer_id, pos, hit, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY pos) AS cum FROM hits)
, ap AS (SELECT a.customer_id, coalesce(sum(CASE WHEN hit THEN cum * 1.0 / pos END), 0) / least(len(a.a), 12) AS ap
         FROM actual a LEFT JOIN prec USING (customer_id) GROUP BY a.customer_id, a.a)
SELECT avg(ap) AS map, count(*) AS n_users FROM ap
"""

RECALL_AT_K = PURCHASES + """
, actual AS (SELECT customer_id, article_id FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23')
, last AS (SELECT customer_id, article_id, max(t_dat) AS lt FROM history GROUP BY 1, 2)
, pred AS (SELECT customer_id, article_id FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lt DESC, article_id) AS pos FROM last) WHERE pos <= 12)
, per AS (SELECT a.customer_id, avg(CASE WHEN pr.article_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS r
          FROM actual a LEFT JOIN pred pr USING (customer_id, article_id) GROUP BY 1)
SELECT avg(r) AS recall, count(*) AS n_users FROM per
"""

HIT_RATE_AT_K = PURCHASES + """
, actual AS (SELECT DISTINCT customer_id, article_id FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23')
, last AS (SELECT customer_id, article_id, max(t_dat) AS lt FROM history GROUP BY 1, 2)
, pred AS (SELECT customer_id, article_id FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY lt DESC, article_id) AS pos FROM last) WHERE pos <= 10)
, per AS (SELECT a.customer_id, max(CASE WHEN pr.article_id IS NOT NULL THEN 1.0 ELSE 0.0 END) AS h
          FROM actual a LEFT JOIN pred pr USING (customer_id, article_id) GROUP BY 1)
SELECT avg(h) AS hit_rate, count(*) AS n_users FROM per
"""

ATTACH_LABELS = PURCHASES + _STANDARD_RULES + """
, wk AS (SELECT * FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23')
SELECT c.customer_id, c.article_id,
       CAST(CASE WHEN (c.customer_id, c.article_id) IN (SELECT (customer_id, article_id) FROM wk) THEN 1 ELSE 0 END AS INTEGER) AS label
FROM (SELECT DISTINCT customer_id, article_id FROM r_oh) c
WHERE c.customer_id IN (SELECT customer_id FROM wk)
"""

_SCORED_WEEK1 = _STANDARD_RULES + """
, wk AS (SELECT DISTINCT customer_id, article_id FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23')
, scored AS (
    SELECT c.customer_id, c.article_id, c.score, CASE WHEN w.article_id IS NOT NULL THEN 1 ELSE 0 END AS label
    FROM r_oh c LEFT JOIN wk w USING (customer_id, article_id)
    WHERE c.customer_id IN (SELECT customer_id FROM wk))
"""

NDCG_AT_K = PURCHASES + _SCORED_WEEK1 + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id) AS pos FROM scored)
, g AS (SELECT customer_id, sum(CASE WHEN pos <= 12 THEN label / log2(pos + 1) ELSE 0 END) AS dcg, sum(label) AS npos
        FROM ranked GROUP BY 1)
, ideal AS (SELECT g.customer_id, sum(1.0 / log2(i + 1)) AS idcg FROM g, range(1, 13) t(i) WHERE i <= g.npos GROUP BY 1)
SELECT avg(CASE WHEN g.npos > 0 THEN g.dcg / ideal.idcg ELSE 1.0 END) AS ndcg, count(*) AS n_groups
FROM g LEFT JOIN ideal USING (customer_id)
"""

AUC = PURCHASES + _SCORED_WEEK1 + """
, r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS ar FROM scored)
, s AS (SELECT sum(CASE WHEN label = 1 THEN ar ELSE 0 END) AS rs, count(*) FILTER (WHERE label = 1) AS n_pos,
               count(*) FILTER (WHERE label = 0) AS n_neg FROM r)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rs - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc, n_pos, n_neg FROM s
"""


# Feature grid: articles with a purchase in weeks 1..9, times weeks 1..6, with end(w).
_GRID = """
, weeks AS (SELECT CAST(range AS INTEGER) AS week, CAST(DATE '2020-09-29' - INTERVAL (7 * range - 1) DAY AS DATE) AS w_end
            FROM range(1, 7))
, grid AS (SELECT a.article_id, w.week, w.w_end FROM (SELECT DISTINCT article_id FROM p WHERE week BETWEEN 1 AND 9) a, weeks w)
"""

WEEK_SALE = PURCHASES + _GRID + """
, wk AS (SELECT article_id, week, count(*) AS n FROM p GROUP BY 1, 2)
, c8 AS (SELECT article_id, wk, count(*) AS u FROM (SELECT customer_id, article_id, max(week) AS wk FROM p WHERE week <= 8 GROUP BY 1, 2) GROUP BY 1, 2)
, c9 AS (SELECT article_id, wk, count(*) AS u FROM (SELECT customer_id, article_id, max(week) AS wk FROM p WHERE week <= 9 GROUP BY 1, 2) GROUP BY 1, 2)
SELECT g.article_id, g.week, coalesce(a.n, 0) AS sale, coalesce(b.n, 0) AS lw_sale,
       coalesce(c8.u, 0) AS sale_uni, coalesce(c9.u, 0) AS lw_sale_uni
FROM grid g
LEFT JOIN wk a ON a.article_id = g.article_id AND a.week = g.week
LEFT JOIN wk b ON b.article_id = g.article_id AND b.week = g.week + 1
LEFT JOIN c8 ON c8.article_id = g.article_id AND c8.wk = g.week
LEFT JOIN c9 ON c9.article_id = g.article_id AND c9.wk = g.week + 1
"""

PERIOD_SALE = PURCHASES + _GRID + """
, win AS (SELECT p.article_id, w.week, count(*) AS sale FROM p JOIN weeks w
          ON p.t_dat >= w.w_end - INTERVAL 15 DAY AND p.t_dat < w.w_end GROUP BY 1, 2)
, tot AS (SELECT week, sum(sale) AS total FROM win GROUP BY 1)
, rk AS (SELECT *, CAST(floor(rank() OVER (PARTITION BY week ORDER BY sale DESC)
                    + (count(*) OVER (PARTITION BY week, sale) - 1) / 2.0) AS INTEGER) AS rank FROM win)
SELECT g.article_id, g.week, coalesce(rk.sale, 0) AS sale, rk.rank, coalesce(rk.sale, 0) * 1.0 / tot.total AS share
FROM grid g LEFT JOIN rk USING (article_id, week) LEFT JOIN tot USING (week)
"""

FULL_SALE = PURCHASES + _GRID + """
SELECT g.article_id, g.week, count(p.article_id) AS full_sale, count(DISTINCT CASE WHEN p.article_id IS NOT NULL THEN (p.customer_id, p.week) END) AS full_sale_uni
FROM grid g LEFT JOIN p ON p.article_id = g.article_id AND p.week >= g.week GROUP BY 1, 2
"""

REPURCHASE_RATIO = PURCHASES + _GRID + """
, per AS (SELECT g.article_id, g.week, p.customer_id, count(*) AS n
          FROM grid g JOIN p ON p.article_id = g.article_id AND p.week >= g.week GROUP BY 1, 2, 3)
, agg AS (SELECT article_id, week, count(*) AS buyers, count(*) FILTER (WHERE n > 1) AS rep FROM per GROUP BY 1, 2)
SELECT g.article_id, g.week, CASE WHEN coalesce(agg.buyers, 0) > 0 THEN agg.rep / (agg.buyers + 1e-6) ELSE 0.0 END AS ratio
FROM grid g LEFT JOIN agg USING (article_id, week)
"""

POPULARITY = PURCHASES + _GRID + """
, tw AS (SELECT w.week, max(p.t_dat) AS T FROM weeks w JOIN p ON p.week >= w.week GROUP BY 1)
, pop AS (SELECT p.article_id, tw.week, sum(1.0 / (date_diff('day', p.t_dat, tw.T) + 1)) AS popularity
          FROM p JOIN tw ON p.week >= tw.week GROUP BY 1, 2)
SELECT g.article_id, g.week, coalesce(pop.popularity, 0.0) AS popularity FROM grid g LEFT JOIN pop USING (article_id, week)
"""

ITEM_AGE = PURCHASES + _GRID + """
, f AS (SELECT article_id, min(t_dat) AS first_t FROM p GROUP BY 1)
SELECT g.article_id, g.week,
       CAST(CASE WHEN f.first_t < g.w_end THEN date_diff('day', f.first_t, g.w_end) END AS INTEGER) AS first_dat
FROM grid g LEFT JOIN f USING (article_id)
"""

ITEM_SNAPSHOT = PURCHASES + """
, lw AS (SELECT * FROM p WHERE week BETWEEN 2 AND 6)
, lp AS (SELECT article_id, week, arg_max(price, (t_dat, customer_id, _row)) AS last_price FROM lw WHERE price IS NOT NULL GROUP BY 1, 2)
, lc AS (SELECT article_id, week, arg_max(sales_channel_id, (t_dat, customer_id, _row)) AS last_channel
         FROM lw WHERE sales_channel_id IS NOT NULL GROUP BY 1, 2)
, s AS (SELECT article_id, week, count(*) AS sale FROM lw GROUP BY 1, 2)
, fs AS (SELECT s.article_id, s.week, count(*) AS full_sale FROM s JOIN p ON p.article_id = s.article_id AND p.week >= s.week GROUP BY 1, 2)
SELECT s.article_id, CAST(s.week - 1 AS INTEGER) AS week, lp.last_price, CAST(lc.last_channel AS INTEGER) AS last_channel,
       s.sale, fs.full_sale
FROM s LEFT JOIN lp USING (article_id, week) LEFT JOIN lc USING (article_id, week) LEFT JOIN fs USING (article_id, week)
"""

ITEM_WEEK_GRID = PURCHASES + _STANDARD_RULES + """
, g AS (SELECT a.article_id, CAST(w.range AS INTEGER) AS week FROM (SELECT DISTINCT article_id FROM r_oh) a, range(1, 8) w)
, wk AS (SELECT article_id, week, count(*) AS n FROM p GROUP BY 1, 2)
SELECT g.article_id, g.week, coalesce(wk.n, 0) AS n_rows, CAST(CASE WHEN coalesce(wk.n, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS valid
FROM g LEFT JOIN wk USING (article_id, week)
"""

_WEEK1_PAIRS = _STANDARD_RULES + """
, wk1 AS (SELECT * FROM p WHERE t_dat >= DATE '2020-09-16' AND t_dat < DATE '2020-09-23')
, pairs AS (SELECT DISTINCT customer_id, article_id FROM r_oh WHERE customer_id IN (SELECT customer_id FROM wk1))
"""

ACTIVITY_FEATURES = PURCHASES + _WEEK1_PAIRS + """
, a AS (SELECT article_id, avg(week) AS i_mean_week FROM history GROUP BY 1)
, c AS (SELECT customer_id, max(week) AS f, min(week) AS l, avg(week) AS m FROM history GROUP BY 1)
SELECT pairs.customer_id, pairs.article_id, a.i_mean_week, CAST(c.f AS INTEGER) AS u_first_week, CAST(c.l AS INTEGER) AS u_last_week,
       c.m AS u_mean_week, CAST(c.f - c.l AS INTEGER) AS u_week_gap
FROM pairs LEFT JOIN a USING (article_id) LEFT JOIN c USING (customer_id)
"""

SPEND_FEATURES = PURCHASES + _WEEK1_PAIRS + """
, c AS (SELECT customer_id, count(*) AS n, max(week) - min(week) AS gap, median(price) AS med FROM history GROUP BY 1)
, lp AS (SELECT article_id, arg_max(price, (t_dat, customer_id, _row)) AS last_price FROM p WHERE week = 2 AND price IS NOT NULL GROUP BY 1)
SELECT pairs.customer_id, pairs.article_id, CASE WHEN c.gap <> 0 THEN c.n * 1.0 / c.gap END AS u_rate,
       c.med AS u_median_price, c.med - lp.last_price AS price_gap
FROM pairs LEFT JOIN c USING (customer_id) LEFT JOIN lp USING (article_id)
"""

TRAILING_YEAR_SALES = PURCHASES + """
, lw AS (SELECT CAST(range AS INTEGER) AS w FROM range(0, 6))
, arts AS (SELECT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END AS article_id,
                  product_code FROM articles)
, i AS (SELECT p.article_id, lw.w, count(*) AS i_year, count(*) FILTER (WHERE p.week = lw.w + 1) AS lw_n
        FROM p JOIN lw ON p.week BETWEEN lw.w + 1 AND lw.w + 52 GROUP BY 1, 2)
, pr AS (SELECT a.product_code, lw.w, count(*) AS p_year FROM p JOIN arts a USING (article_id)
         JOIN lw ON p.week BETWEEN lw.w + 1 AND lw.w + 52 GROUP BY 1, 2)
SELECT i.article_id, i.w AS week, i.i_year, pr.p_year, i.lw_n * 1.0 / i.i_year AS lw_share
FROM i LEFT JOIN arts a USING (article_id) LEFT JOIN pr ON pr.product_code = a.product_code AND pr.w = i.w
"""

SANITIZE_NUMERIC = WEEK_SALE.replace("SELECT g.article_id, g.week, coalesce(a.n, 0) AS sale",
                                     ", ws AS (SELECT g.article_id, g.week, coalesce(a.n, 0) AS sale", 1).rstrip() + """
)
SELECT article_id, week,
       CASE WHEN lw_sale <> 0 THEN (sale - lw_sale) * 1.0 / lw_sale
            WHEN sale = lw_sale THEN 0.0
            WHEN sale > lw_sale THEN 1.7976931348623157e308 ELSE -1.7976931348623157e308 END AS r
FROM ws
"""


_DECAY_AND_POPULAR_DECAY = """
, r_ohd AS (
    SELECT customer_id, article_id, score FROM (
        SELECT h.customer_id, h.article_id, sum(d.value) AS score
        FROM history h JOIN decay d USING (article_id, t_dat) GROUP BY 1, 2) WHERE score > 150
), top_pd AS (SELECT article_id, sum(value * n) AS score FROM decay GROUP BY 1 ORDER BY score DESC, article_id LIMIT 12
), best AS (
    SELECT customer_id, article_id, max(score) AS score FROM (
        SELECT * FROM r_ohd UNION ALL SELECT t.customer_id, top_pd.article_id, top_pd.score FROM targets t, top_pd) GROUP BY 1, 2
)
"""

RANKED_LISTS = PURCHASES + _DECAY_AND_POPULAR_DECAY + """
SELECT customer_id, list(article_id ORDER BY score DESC, article_id) AS articles FROM best GROUP BY 1
"""

PREDICTION_STRINGS = PURCHASES + _DECAY_AND_POPULAR_DECAY + """
SELECT customer_id, array_to_string(list(article_id ORDER BY score DESC, article_id), ' ') AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, article_id) AS rn FROM best) WHERE rn <= 12
GROUP BY 1
"""


_ARTICLES = """
, arts AS (SELECT * REPLACE (CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0')
                                   ELSE trim(article_id) END AS article_id) FROM articles)
, item_gender AS (
    SELECT article_id, CAST(CASE
        WHEN index_group_name = 'Ladieswear' THEN 2
        WHEN index_group_name = 'Menswear' THEN 1
        WHEN lower(department_name) LIKE '%girl%' OR lower(department_name) LIKE '%ladies%' OR product_type_name IN (
            'Bra', 'Underwear Tights', 'Leggings/Tights', 'Hair clip', 'Hair string', 'Hair/alice band', 'Bikini top',
            'Skirt', 'Dress', 'Earring', 'Alice band', 'Straw hat', 'Necklace', 'Ballerinas', 'Blouse', 'Beanie',
            'Giftbox', 'Pumps', 'Bootie', 'Heeled sandals', 'Nipple covers', 'Hair ties', 'Underwear corset',
            'Bra extender', 'Underdress', 'Underwear set', 'Sarong', 'Leg warmers', 'Hairband', 'Tote bag', 'Earrings',
            'Flat shoes', 'Heels', 'Cap', 'Shoulder bag', 'Headband', 'Baby Bib', 'Cross-body bag', 'Bumbag') THEN 2
        WHEN lower(department_name) LIKE '%boy%' OR lower(department_name) LIKE '%men%' THEN 1
        ELSE 0 END AS INTEGER) AS article_gender
    FROM articles
)
"""

ITEM_GENDER = PURCHASES + _ARTICLES + """
SELECT article_id, article_gender FROM item_gender
"""

ITEM_SEASON = PURCHASES + """
SELECT article_id, CAST(CASE
    WHEN product_type_name IN ('Sunglasses', 'Hat/brim', 'Sandals', 'Flat shoe', 'Heeled sandals', 'Polo shirt', 'Dress',
        'T-shirt', 'Skirt', 'Vest top', 'Swimwear top', 'Swimsuit', 'Swimwear bottom', 'Bikini top', 'Shorts') THEN 1
    WHEN product_type_name IN ('Beanie', 'Felt hat', 'Outdoor overall', 'Long John', 'Pyjama bottom', 'Hat/beanie',
        'Leggings/Tights', 'Hoodie', 'Underwear Tights', 'Pyjama set', 'Boots', 'Cardigan', 'Sweater', 'Jacket', 'Scarf',
        'Coat', 'Gloves', 'Outdoor Waistcoat') THEN 2
    ELSE 0 END AS INTEGER) AS season_type
FROM articles
"""

USER_GENDER = PURCHASES + _ARTICLES + """
, g AS (SELECT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END AS article_id,
               article_gender FROM item_gender)
, c AS (SELECT p.customer_id, count(*) AS total, count(*) FILTER (WHERE g.article_gender = 2) AS f,
               count(*) FILTER (WHERE g.article_gender = 1) AS m
        FROM p LEFT JOIN g USING (article_id) GROUP BY 1)
SELECT cu.customer_id, CAST(CASE WHEN c.f * 1.0 / c.total >= 0.8 THEN 2 WHEN c.m * 1.0 / c.total >= 0.8 THEN 1 ELSE 0 END AS INTEGER)
       AS user_gender
FROM customers cu LEFT JOIN c USING (customer_id)
"""


def _code_sql(table: str, key: str, cols, text) -> str:
    parts = [f"SELECT {key}"]
    joins = []
    for c in cols:
        expr = text(c)
        parts.append(f", CAST(d_{c}.code AS INTEGER) AS {c}")
        joins.append(f"LEFT JOIN (SELECT v, row_number() OVER (ORDER BY v COLLATE \"C\") AS code FROM "
                     f"(SELECT DISTINCT {expr} AS v FROM {table})) d_{c} ON d_{c}.v = {expr}")
    return "".join(parts) + f" FROM {table} " + " ".join(joins)


LABEL_ENCODE_ARTICLES = PURCHASES + _code_sql(
    "articles", "article_id",
    ["product_code", "product_type_no", "product_group_name", "graphical_appearance_no", "colour_group_code",
     "perceived_colour_value_id", "perceived_colour_master_id", "department_no", "index_code", "index_group_no",
     "section_no", "garment_group_no"],
    lambda c: f"CAST({c} AS VARCHAR)")

LABEL_ENCODE_CUSTOMERS = PURCHASES + _code_sql(
    "customers", "customer_id", ["FN", "Active", "club_member_status", "fashion_news_frequency", "postal_code"],
    lambda c: (f"CAST(coalesce({c}, -1.0) AS VARCHAR)" if c in ("FN", "Active") else f"coalesce({c}, '-1')"))

ID_MAP_ROUNDTRIP = PURCHASES + """
SELECT 'customer' AS kind, customer_id AS raw_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS idx
FROM (SELECT DISTINCT customer_id FROM customers)
UNION ALL
SELECT 'article', article_id, CAST(row_number() OVER (ORDER BY article_id) AS INTEGER)
FROM (SELECT DISTINCT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END
      AS article_id FROM articles)
"""

EMBEDDING_TABLE = PURCHASES + """
SELECT DISTINCT 'article' AS kind, model_name,
       CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END AS id, vector
FROM article_vectors WHERE len(vector) = 16 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
UNION ALL
SELECT DISTINCT 'customer', model_name, customer_id, vector
FROM customer_vectors WHERE len(vector) = 16 AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
"""

INGEST_TRANSACTIONS = PURCHASES + """
SELECT p.t_dat, p.customer_id, p.article_id, p.price, p.sales_channel_id, p.week,
       p.customer_id IN (SELECT customer_id FROM customers) AS known_customer,
       p.article_id IN (SELECT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0')
                               ELSE trim(article_id) END FROM articles) AS known_article
FROM p
"""

TRANSACTIONS_STREAM_INGEST = INGEST_TRANSACTIONS

PREPROCESS_DATASET = PURCHASES + """
, cmap AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS idx
           FROM (SELECT DISTINCT customer_id FROM customers))
, amap AS (SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) AS INTEGER) AS idx
           FROM (SELECT DISTINCT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0')
                                      ELSE trim(article_id) END AS article_id FROM articles))
SELECT p.t_dat, cmap.idx AS customer_id, amap.idx AS article_id, p.price, p.sales_channel_id
FROM p LEFT JOIN cmap USING (customer_id) LEFT JOIN amap USING (article_id)
"""


PURCHASE_SEQUENCES = PURCHASES + """
SELECT customer_id, list(article_id ORDER BY t_dat, _row) AS tokens FROM p WHERE t_dat < DATE '2020-08-19' GROUP BY 1
"""

_TWO_TOWER = """
, tt AS (SELECT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END AS article_id,
                any_value(vector) AS vector
         FROM article_vectors WHERE model_name = 'two_tower' GROUP BY 1)
, arts AS (SELECT DISTINCT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END
           AS article_id, product_code FROM articles)
, iv AS (SELECT a.article_id, a.product_code,
                CASE WHEN tt.vector IS NULL OR sqrt(list_sum(list_transform(tt.vector, lambda x: CAST(x AS DOUBLE) * x))) = 0
                     THEN list_transform(range(16), lambda i: CAST(0.25 AS FLOAT))
                     ELSE list_transform(tt.vector, lambda x: CAST(CAST(x AS DOUBLE)
                          / sqrt(list_sum(list_transform(tt.vector, lambda y: CAST(y AS DOUBLE) * CAST(y AS DOUBLE)))) AS FLOAT))
                END AS vector
         FROM arts a LEFT JOIN tt USING (article_id))
"""

ITEM_VECTORS = PURCHASES + _TWO_TOWER + """
SELECT article_id, vector FROM iv
"""

PRODUCT_VECTORS = PURCHASES + _TWO_TOWER + """
, comp AS (SELECT iv.product_code, t.i, sum(CAST(iv.vector[t.i] AS DOUBLE)) AS c FROM iv, range(1, 17) t(i) GROUP BY 1, 2)
, s AS (SELECT product_code, list(c ORDER BY i) AS v FROM comp GROUP BY 1)
SELECT product_code, list_transform(v, lambda x: CAST(x / sqrt(list_sum(list_transform(v, lambda y: y * y))) AS FLOAT)) AS vector FROM s
"""

USER_VECTORS = PURCHASES + _TWO_TOWER + """
, rows AS (SELECT h.customer_id, tt.vector FROM p h JOIN tt USING (article_id) WHERE h.t_dat < DATE '2020-08-19')
, comp AS (SELECT r.customer_id, t.i, avg(CAST(r.vector[t.i] AS DOUBLE)) AS c FROM rows r, range(1, 17) t(i) GROUP BY 1, 2)
, m AS (SELECT customer_id, list(c ORDER BY i) AS v FROM comp GROUP BY 1)
, u AS (SELECT customer_id, CASE WHEN sqrt(list_sum(list_transform(v, lambda y: y * y))) > 0
               THEN list_transform(v, lambda x: CAST(x / sqrt(list_sum(list_transform(v, lambda y: y * y))) AS FLOAT)) END AS vector FROM m)
SELECT c.customer_id, coalesce(u.vector, list_transform(range(16), lambda i: CAST(1.0 / 16 AS FLOAT))) AS vector
FROM customers c LEFT JOIN u USING (customer_id)
"""

TFIDF = PURCHASES + """
, docs AS (SELECT article_id, lower(concat_ws(' ', coalesce(prod_name, ''), coalesce(product_type_name, ''),
                 coalesce(product_group_name, ''), coalesce(graphical_appearance_name, ''), coalesce(colour_group_name, ''),
                 coalesce(perceived_colour_value_name, ''), coalesce(perceived_colour_master_name, ''),
                 coalesce(department_name, ''), coalesce(index_name, ''), coalesce(index_group_name, ''),
                 coalesce(section_name, ''), coalesce(garment_group_name, ''), coalesce(detail_desc, 'nan'))) AS text FROM articles)
, toks AS (SELECT article_id, unnest(regexp_extract_all(text, '[\\pL\\p{Nd}_]{2,}')) AS term FROM docs)
, tf AS (SELECT article_id, term, count(*) AS tf FROM toks GROUP BY 1, 2)
, df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1 HAVING count(*) >= 3)
, w AS (SELECT tf.article_id, tf.term, tf.tf * (ln((1 + (SELECT count(*) FROM articles)) / (1.0 + df.df)) + 1) AS w
        FROM tf JOIN df USING (term))
SELECT article_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY article_id)) AS weight FROM w
"""

EMBEDDING_SIMILARITY = PURCHASES + _STANDARD_RULES + """
, av AS (SELECT DISTINCT CASE WHEN length(trim(article_id)) < 10 THEN lpad(trim(article_id), 10, '0') ELSE trim(article_id) END
         AS article_id, model_name, vector FROM article_vectors)
, cv AS (SELECT DISTINCT customer_id, model_name, vector FROM customer_vectors)
, models AS (SELECT DISTINCT model_name FROM (SELECT model_name FROM av UNION SELECT model_name FROM cv))
, pairs AS (SELECT DISTINCT customer_id, article_id FROM r_oh)
SELECT pairs.customer_id, pairs.article_id, models.model_name,
       list_sum(list_transform(range(16), lambda i: CAST(cv.vector[i + 1] AS DOUBLE) * CAST(av.vector[i + 1] AS DOUBLE))) AS similarity
FROM pairs CROSS JOIN models
LEFT JOIN cv ON cv.customer_id = pairs.customer_id AND cv.model_name = models.model_name
LEFT JOIN av ON av.article_id = pairs.article_id AND av.model_name = models.model_name
"""


# Sequence positions: each customer's rows by date, then file order.
_SEQUENCES = """
, seq AS (SELECT customer_id, article_id, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, _row) AS pos,
                 count(*) OVER (PARTITION BY customer_id) AS L FROM history)
, sim_all AS (
    SELECT a.article_id, b.article_id AS neighbour_id,
           sum((CASE WHEN b.pos > a.pos THEN 1.0 ELSE 0.9 END) * pow(0.7, abs(b.pos - a.pos) - 1) / ln(1 + a.L)) AS weight
    FROM seq a JOIN seq b ON a.customer_id = b.customer_id AND a.pos <> b.pos
    WHERE a.pos < a.L GROUP BY 1, 2)
, sim AS (
    SELECT article_id, neighbour_id, weight, CAST(rn AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY weight DESC, neighbour_id) AS rn,
               count(*) OVER (PARTITION BY article_id) AS nb FROM sim_all) WHERE nb >= 5 AND rn <= 20)
"""

ITEM_SIMILARITY = PURCHASES + _SEQUENCES + """
SELECT * FROM sim
"""

ITEM_CF = PURCHASES + _SEQUENCES + """
SELECT h.customer_id, sim.neighbour_id AS article_id, 'ItemCF_1' AS method, sim.weight AS score
FROM history h JOIN sim USING (article_id)
WHERE h.t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY
"""

GENERATE_CANDIDATES = PURCHASES + _STANDARD_RULES + """
, r_pd AS (
    SELECT t.customer_id, top.article_id, 'TimeHistoryDecay_1' AS method, top.score FROM targets t,
           (SELECT article_id, sum(value * n) AS score FROM decay GROUP BY 1 ORDER BY score DESC, article_id LIMIT 12) top
), u AS (
    SELECT *, 0 AS idx FROM r_oh UNION ALL SELECT *, 1 FROM r_ip UNION ALL SELECT *, 2 FROM r_pd
), cut AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY idx, customer_id ORDER BY score DESC, article_id) AS rn FROM u)
    WHERE rn <= 200
), ml AS (SELECT customer_id, article_id, list(method ORDER BY idx) AS source_methods
          FROM (SELECT customer_id, article_id, method, min(idx) AS idx FROM cut GROUP BY 1, 2, 3) GROUP BY 1, 2
), m AS (SELECT customer_id, article_id, 'ensemble' AS source_method, sum(score) AS source_score FROM cut GROUP BY 1, 2)
SELECT customer_id, article_id, source_method, source_score, source_methods, CAST(rn AS INTEGER) AS source_rank FROM (
    SELECT m.*, ml.source_methods, row_number() OVER (PARTITION BY customer_id ORDER BY source_score DESC, article_id) AS rn
    FROM m JOIN ml USING (customer_id, article_id)) WHERE rn <= 500
"""

PIVOT_RULE_SCORES = PURCHASES + _SEQUENCES + _STANDARD_RULES + """
, cf AS (SELECT h.customer_id, sim.neighbour_id AS article_id, 'ItemCF_1' AS method, sim.weight AS score
         FROM history h JOIN sim USING (article_id)
         WHERE h.t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY)
, u AS (SELECT * FROM r_oh UNION ALL SELECT * FROM cf UNION ALL SELECT * FROM r_pop)
SELECT customer_id, article_id,
       sum(score) FILTER (WHERE method = 'OrderHistory_1') AS orderhistory_1,
       sum(score) FILTER (WHERE method = 'ItemCF_1') AS itemcf_1,
       sum(score) FILTER (WHERE method = 'TimeHistory_1') AS timehistory_1
FROM u GROUP BY 1, 2
"""


# Weeks 1..5: repurchase candidates on the history before start(w), labelled by week w.
_TRAIN_WEEKS = """
, wk AS (SELECT CAST(range AS INTEGER) AS week,
                CAST(DATE '2020-09-29' - INTERVAL (7 * range + 6) DAY AS DATE) AS w_start FROM range(1, 6))
, hist_w AS (SELECT wk.week, p.customer_id, p.article_id, max(p.t_dat) AS last_t
             FROM wk JOIN p ON p.t_dat < wk.w_start GROUP BY 1, 2, 3)
, cand AS (SELECT week, customer_id, article_id FROM (
             SELECT *, date_diff('day', last_t, max(last_t) OVER (PARTITION BY week, customer_id)) AS gap FROM hist_w)
           WHERE gap < 7)
, bought AS (SELECT DISTINCT wk.week, p.customer_id, p.article_id FROM wk JOIN p
             ON p.t_dat >= wk.w_start AND p.t_dat < wk.w_start + INTERVAL 7 DAY)
, tv AS (SELECT c.week, c.customer_id, c.article_id,
                CAST(CASE WHEN b.article_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label, c.week = 1 AS is_valid
         FROM cand c LEFT JOIN bought b USING (week, customer_id, article_id)
         WHERE (c.week, c.customer_id) IN (SELECT (week, customer_id) FROM bought))
"""

TRAIN_VALID_SPLIT = PURCHASES + _TRAIN_WEEKS + """
SELECT * FROM tv
"""

DROP_NEGATIVE_GROUPS = PURCHASES + _TRAIN_WEEKS + """
SELECT week, customer_id, article_id, label, count(*) OVER (PARTITION BY week, customer_id) AS group_size FROM (
    SELECT *, max(label) OVER (PARTITION BY week, customer_id) AS mx FROM tv WHERE NOT is_valid) WHERE mx > 0
"""

MINMAX_FUSION = PIVOT_RULE_SCORES.replace("SELECT customer_id, article_id,\n       sum(score) FILTER", ", wide AS (SELECT customer_id, article_id,\n       sum(score) FILTER", 1).rstrip() + """)
, b AS (SELECT min(orderhistory_1) AS lo1, max(orderhistory_1) AS hi1, min(itemcf_1) AS lo2, max(itemcf_1) AS hi2,
               min(timehistory_1) AS lo3, max(timehistory_1) AS hi3 FROM wide)
, f AS (SELECT wide.*,
          coalesce(CASE WHEN b.hi1 > b.lo1 THEN (orderhistory_1 - b.lo1) / (b.hi1 - b.lo1) ELSE (CASE WHEN orderhistory_1 IS NOT NULL THEN 0.0 END) END, 0.0)
        + coalesce(CASE WHEN b.hi2 > b.lo2 THEN (itemcf_1 - b.lo2) / (b.hi2 - b.lo2) ELSE (CASE WHEN itemcf_1 IS NOT NULL THEN 0.0 END) END, 0.0)
        + coalesce(CASE WHEN b.hi3 > b.lo3 THEN (timehistory_1 - b.lo3) / (b.hi3 - b.lo3) ELSE (CASE WHEN timehistory_1 IS NOT NULL THEN 0.0 END) END, 0.0)
          AS fused FROM wide, b)
, r AS (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY fused DESC)
                  + (count(*) OVER (PARTITION BY customer_id, fused) - 1) / 2.0 AS fused_rank FROM f)
SELECT customer_id, article_id, orderhistory_1, itemcf_1, timehistory_1, fused, fused_rank FROM r WHERE fused_rank <= 50
"""

GROUP_ITEM_CF = PURCHASES + """
, gh AS (SELECT h.*, g.age_bin FROM history h JOIN age_groups g USING (customer_id) WHERE g.age_bin IS NOT NULL)
, seq AS (SELECT customer_id, age_bin, article_id, row_number() OVER (PARTITION BY customer_id ORDER BY t_dat, _row) AS pos,
                 count(*) OVER (PARTITION BY customer_id) AS L FROM gh)
, sim_all AS (
    SELECT a.age_bin, a.article_id, b.article_id AS neighbour_id,
           sum((CASE WHEN b.pos > a.pos THEN 1.0 ELSE 0.9 END) * pow(0.7, abs(b.pos - a.pos) - 1) / ln(1 + a.L)) AS weight
    FROM seq a JOIN seq b ON a.customer_id = b.customer_id AND a.pos <> b.pos
    WHERE a.pos < a.L GROUP BY 1, 2, 3)
, sim AS (
    SELECT age_bin, article_id, neighbour_id, weight FROM (
        SELECT *, row_number() OVER (PARTITION BY age_bin, article_id ORDER BY weight DESC, neighbour_id) AS rn,
               count(*) OVER (PARTITION BY age_bin, article_id) AS nb FROM sim_all) WHERE nb >= 5 AND rn <= 20)
SELECT t.customer_id, sim.neighbour_id AS article_id, 'UGItemCF_1' AS method, sim.weight AS score
FROM gh t JOIN sim ON sim.age_bin = t.age_bin AND sim.article_id = t.article_id
WHERE t.t_dat > (SELECT max(t_dat) FROM history) - INTERVAL 7 DAY
"""
