"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each statement runs over views named after the input tables (``rating_events``,
``movie_catalog``, ``dump_lines``) and states what a job returns in plain SQL: windows
over whole strata, the penalty grid as a cross join, one fit per penalty. It is written
for clarity, not scale; the Spark jobs compute the same results without those costs.
"""

from __future__ import annotations

# The half-star rating scale as a SQL list.
HALF_STARS_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

# Clean ratings, the movie dimension and the enriched facts.
FACTS_CTES_SQL = f"""
clean AS (
    SELECT user_id, movie_id, rating, epoch_s, received_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, received_at DESC, rating DESC) AS rn
        FROM rating_events
        WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
          AND rating IN {HALF_STARS_SQL}
    ) WHERE rn = 1
),
dim AS (
    SELECT movie_id,
           CASE WHEN NOT conflicting THEN title END AS title,
           CASE WHEN NOT conflicting THEN genres END AS genres,
           CASE WHEN NOT conflicting THEN nullif(regexp_extract(title, '\\(([0-9]+)\\)', 1), '') END AS release_year,
           n_listings, conflicting
    FROM (
        SELECT movie_id, count(*) AS n_listings, min(title) AS title, min(genres) AS genres,
               (count(DISTINCT title) > 1 OR (count(title) > 0 AND count(title) < count(*))
                OR count(DISTINCT genres) > 1 OR (count(genres) > 0 AND count(genres) < count(*))) AS conflicting
        FROM movie_catalog GROUP BY movie_id
    )
),
facts AS (
    SELECT c.user_id, c.movie_id, c.rating, c.epoch_s, make_timestamp(c.epoch_s * 1000000) AS rating_time,
           d.title, d.genres, d.release_year
    FROM clean c LEFT JOIN dim d ON c.movie_id = d.movie_id
)"""

# One holdout level over {src} with salt {salt}, named {out}: strata from the distinct
# quantiles, candidates by a plain window per stratum, then the known-key check.
SPLIT_LEVEL_SQL = """
{out}_q AS (
    SELECT quantile_cont(rating, 0.0) AS q0, quantile_cont(rating, 0.25) AS q25,
           quantile_cont(rating, 0.5) AS q50, quantile_cont(rating, 0.75) AS q75,
           quantile_cont(rating, 1.0) AS q100
    FROM {src}
),
{out}_ranked AS (
    SELECT s.*,
           row_number() OVER (PARTITION BY stratum
                              ORDER BY md5('{salt}:' || CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR)),
                                       user_id, movie_id) AS rn,
           count(*) OVER (PARTITION BY stratum) AS n_stratum
    FROM (
        SELECT f.*,
               CAST(q.q25 > q.q0 AND f.rating > q.q25 AS INTEGER) + CAST(q.q50 > q.q25 AND f.rating > q.q50 AS INTEGER)
             + CAST(q.q75 > q.q50 AND f.rating > q.q75 AS INTEGER) + CAST(q.q100 > q.q75 AND f.rating > q.q100 AS INTEGER)
               AS stratum
        FROM {src} f CROSS JOIN {out}_q q
    ) s
),
{out}_marked AS (
    SELECT * EXCLUDE (rn, n_stratum), rn <= (n_stratum + 9) // 10 AS candidate FROM {out}_ranked
),
{out}_known_users AS (SELECT DISTINCT user_id FROM {out}_marked WHERE NOT candidate),
{out}_known_movies AS (SELECT DISTINCT movie_id FROM {out}_marked WHERE NOT candidate),
{out} AS (
    SELECT m.*,
           CASE WHEN candidate THEN ku.user_id IS NULL END AS unseen_user,
           CASE WHEN candidate THEN km.movie_id IS NULL END AS unseen_movie,
           candidate AND ku.user_id IS NOT NULL AND km.movie_id IS NOT NULL AS held_out
    FROM {out}_marked m
    LEFT JOIN {out}_known_users ku ON m.user_id = ku.user_id
    LEFT JOIN {out}_known_movies km ON m.movie_id = km.movie_id
)"""

FACT_COLUMNS_SQL = "user_id, movie_id, rating, epoch_s, rating_time, title, genres, release_year"

# Both levels and the resulting sides.
SIDES_CTES_SQL = (
    FACTS_CTES_SQL
    + ","
    + SPLIT_LEVEL_SQL.format(src="facts", salt="1:outer", out="outer_split")
    + f""",
dev AS (SELECT {FACT_COLUMNS_SQL} FROM outer_split WHERE NOT held_out),"""
    + SPLIT_LEVEL_SQL.format(src="dev", salt="1:inner", out="inner_split")
    + f""",
sides AS (
    SELECT {FACT_COLUMNS_SQL}, CASE WHEN held_out THEN 'test' ELSE 'train' END AS side FROM inner_split
    UNION ALL
    SELECT {FACT_COLUMNS_SQL}, 'validation' AS side FROM outer_split WHERE held_out
)"""
)

# The sequential effect model fitted on {rows} around the mean {mu} for every penalty of
# the table {penalties}, as tables {p}_bm, {p}_bu, {p}_by (penalty, key, b).
FIT_SQL = """
{p}_bm AS (
    SELECT g.penalty, t.movie_id, sum(t.rating - {mu}) / (count(*) + g.penalty) AS b
    FROM {rows} t CROSS JOIN {penalties} g GROUP BY g.penalty, t.movie_id
),
{p}_bu AS (
    SELECT g.penalty, t.user_id, sum(t.rating - {mu} - bm.b) / (count(*) + g.penalty) AS b
    FROM {rows} t CROSS JOIN {penalties} g
    JOIN {p}_bm bm ON bm.penalty = g.penalty AND bm.movie_id = t.movie_id
    GROUP BY g.penalty, t.user_id
),
{p}_by AS (
    SELECT g.penalty, t.release_year, sum(t.rating - {mu} - bm.b - bu.b) / (count(*) + g.penalty) AS b
    FROM {rows} t CROSS JOIN {penalties} g
    JOIN {p}_bm bm ON bm.penalty = g.penalty AND bm.movie_id = t.movie_id
    JOIN {p}_bu bu ON bu.penalty = g.penalty AND bu.user_id = t.user_id
    GROUP BY g.penalty, t.release_year
),
{p}_pred AS (
    SELECT g.penalty, t.user_id, t.movie_id, t.rating, {mu} + bm.b + bu.b + byr.b AS pred
    FROM {scored} t CROSS JOIN {penalties} g
    LEFT JOIN {p}_bm bm ON bm.penalty = g.penalty AND bm.movie_id = t.movie_id
    LEFT JOIN {p}_bu bu ON bu.penalty = g.penalty AND bu.user_id = t.user_id
    LEFT JOIN {p}_by byr ON byr.penalty = g.penalty AND byr.release_year IS NOT DISTINCT FROM t.release_year
),
{p}_curve AS (
    SELECT penalty, CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END AS rmse
    FROM {p}_pred GROUP BY penalty
)"""

# Train, test, the grid and the tuning curve on test.
TUNING_CTES_SQL = (
    SIDES_CTES_SQL
    + """,
grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS penalty FROM range(41) t(i)),
zero AS (SELECT 0.0::DOUBLE AS penalty),
train AS (SELECT * FROM sides WHERE side = 'train'),
test AS (SELECT * FROM sides WHERE side = 'test'),
validation AS (SELECT * FROM sides WHERE side = 'validation'),
dev_rows AS (SELECT * FROM sides WHERE side IN ('train', 'test')),
mu AS (SELECT avg(rating) AS mu FROM train),"""
    + FIT_SQL.format(p="g", rows="train", mu="(SELECT mu FROM mu)", penalties="grid", scored="test")
    + """,
best AS (SELECT penalty, rmse FROM g_curve WHERE rmse IS NOT NULL ORDER BY rmse, penalty LIMIT 1),
dev_mu AS (SELECT avg(rating) AS mu FROM dev_rows),"""
    + FIT_SQL.format(p="f", rows="dev_rows", mu="(SELECT mu FROM dev_mu)", penalties="best", scored="validation")
)


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


# Statements keyed by the job they check.
REFERENCE_SQL: dict[str, str] = {
    "clean_ratings": _with(FACTS_CTES_SQL, "SELECT * FROM clean"),
    "movie_dimension": _with(FACTS_CTES_SQL, "SELECT * FROM dim"),
    "extract_release_year": """
        SELECT movie_id, title, nullif(regexp_extract(title, '\\(([0-9]+)\\)', 1), '') AS release_year
        FROM movie_catalog""",
    "rating_facts": _with(FACTS_CTES_SQL, "SELECT * FROM facts"),
    "rating_history": f"""
        SELECT user_id, movie_id, epoch_s,
               lead(epoch_s) OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s) AS until_s, rating
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, epoch_s
                                           ORDER BY received_at DESC, rating DESC) AS rn
              FROM rating_events
              WHERE movie_id IS NOT NULL AND epoch_s IS NOT NULL AND rating IN {HALF_STARS_SQL})
        WHERE rn = 1""",
    "also_liked_movies": _with(
        FACTS_CTES_SQL
        + """,
likes AS (SELECT user_id, movie_id FROM clean WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS n_both
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
),
scored AS (
    SELECT p.*, n_both / (a.n + b.n - n_both) AS similarity
    FROM pairs p JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = other_movie_id
)""",
        """SELECT movie_id, CAST(rank AS INT) AS rank, other_movie_id, n_both, similarity
           FROM (SELECT *, row_number() OVER (PARTITION BY movie_id
                                              ORDER BY similarity DESC, n_both DESC, other_movie_id) AS rank
                 FROM scored) WHERE rank <= 10""",
    ),
    "holdout_split": _with(
        SIDES_CTES_SQL,
        "SELECT user_id, movie_id, CASE WHEN held_out THEN 'validation' ELSE 'dev' END AS side FROM outer_split",
    ),
    "nested_holdout_split": _with(SIDES_CTES_SQL, "SELECT user_id, movie_id, side FROM sides"),
    "stratified_sample": _with(
        SIDES_CTES_SQL, "SELECT user_id, movie_id, stratum FROM outer_split WHERE candidate"
    ),
    "returned_candidates": _with(
        SIDES_CTES_SQL,
        """SELECT 'outer' AS level, user_id, movie_id, unseen_user, unseen_movie FROM outer_split
           WHERE candidate AND NOT held_out
           UNION ALL
           SELECT 'inner', user_id, movie_id, unseen_user, unseen_movie FROM inner_split
           WHERE candidate AND NOT held_out""",
    ),
    "holdout_repair_counts": _with(
        SIDES_CTES_SQL,
        """SELECT level, stratum, count(*) AS n_rows, count(*) FILTER (WHERE candidate) AS n_candidates,
                  count(*) FILTER (WHERE held_out) AS n_held_out,
                  count(*) FILTER (WHERE candidate AND NOT held_out) AS n_returned
           FROM (SELECT 'outer' AS level, * FROM outer_split UNION ALL BY NAME SELECT 'inner' AS level, * FROM inner_split)
           GROUP BY level, stratum""",
    ),
    "split_quantiles": _with(
        SIDES_CTES_SQL,
        """SELECT level, pct, value,
                  value > first_value(value) OVER w AND value > coalesce(lag(value) OVER w, value - 1) AS is_cut
           FROM (
               SELECT 'outer' AS level, unnest([0, 25, 50, 75, 100]) AS pct, unnest([q0, q25, q50, q75, q100]) AS value
               FROM outer_split_q
               UNION ALL
               SELECT 'inner', unnest([0, 25, 50, 75, 100]), unnest([q0, q25, q50, q75, q100]) FROM inner_split_q
           )
           WINDOW w AS (PARTITION BY level ORDER BY pct)""",
    ),
    "global_mean": _with(TUNING_CTES_SQL, "SELECT count(*) AS n_rows, avg(rating) AS mean_rating FROM train"),
    "movie_effects": _with(
        TUNING_CTES_SQL,
        """SELECT bm.movie_id, bm.b AS effect, n.n_rows FROM g_bm bm
           JOIN (SELECT movie_id, count(*) AS n_rows FROM train GROUP BY movie_id) n USING (movie_id)
           WHERE bm.penalty = 0""",
    ),
    "user_effects": _with(
        TUNING_CTES_SQL,
        """SELECT bu.user_id, bu.b AS effect, n.n_rows FROM g_bu bu
           JOIN (SELECT user_id, count(*) AS n_rows FROM train GROUP BY user_id) n USING (user_id)
           WHERE bu.penalty = 0""",
    ),
    "year_effects": _with(
        TUNING_CTES_SQL,
        """SELECT byr.release_year, byr.b AS effect, n.n_rows FROM g_by byr
           JOIN (SELECT release_year, count(*) AS n_rows FROM train GROUP BY release_year) n
             ON byr.release_year IS NOT DISTINCT FROM n.release_year
           WHERE byr.penalty = 0""",
    ),
    "penalty_sweep": _with(TUNING_CTES_SQL, "SELECT penalty, rmse FROM g_curve"),
    "best_penalty": _with(TUNING_CTES_SQL, "SELECT penalty, rmse FROM best"),
    "final_evaluation": _with(
        TUNING_CTES_SQL,
        """SELECT (SELECT penalty FROM best) AS penalty, rmse,
                  (SELECT count(*) FROM validation) AS n_scored
           FROM f_curve""",
    ),
    "predict_ratings": _with(TUNING_CTES_SQL, "SELECT user_id, movie_id, rating, pred FROM f_pred"),
    "effect_shrinkage": _with(
        TUNING_CTES_SQL,
        """SELECT movie_id, count(*) AS n_rows,
                  sum(rating - (SELECT mu FROM mu)) / count(*) AS plain_effect,
                  sum(rating - (SELECT mu FROM mu)) / (count(*) + (SELECT penalty FROM best)) AS shrunk_effect
           FROM train GROUP BY movie_id""",
    ),
    "regularized_effects": _with(
        TUNING_CTES_SQL,
        """SELECT 'mean' AS kind, NULL::BIGINT AS movie_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS release_year,
                  (SELECT mu FROM mu) AS effect, (SELECT penalty FROM best) AS penalty
           UNION ALL
           SELECT 'movie', movie_id, NULL, NULL, b, penalty FROM g_bm WHERE penalty = (SELECT penalty FROM best)
           UNION ALL
           SELECT 'user', NULL, user_id, NULL, b, penalty FROM g_bu WHERE penalty = (SELECT penalty FROM best)
           UNION ALL
           SELECT 'year', NULL, NULL, release_year, b, penalty FROM g_by WHERE penalty = (SELECT penalty FROM best)""",
    ),
}


def _tuning_with(extra_ctes: str, select: str) -> str:
    return _with(TUNING_CTES_SQL + "," + extra_ctes, select)


# The tuning curve on validation of models refitted on development rows.
VALIDATION_CURVE_CTES_SQL = FIT_SQL.format(
    p="v", rows="dev_rows", mu="(SELECT mu FROM dev_mu)", penalties="grid", scored="validation"
)

# The validation-tuned protocol: penalty chosen on validation, refit around the train mean.
STALE_MEAN_CTES_SQL = (
    VALIDATION_CURVE_CTES_SQL
    + """,
v_best AS (SELECT penalty FROM v_curve WHERE rmse IS NOT NULL ORDER BY rmse, penalty LIMIT 1),"""
    + FIT_SQL.format(p="s", rows="dev_rows", mu="(SELECT mu FROM mu)", penalties="v_best", scored="validation")
)

REFERENCE_SQL["validation_penalty_sweep"] = _tuning_with(VALIDATION_CURVE_CTES_SQL, "SELECT penalty, rmse FROM v_curve")
REFERENCE_SQL["reference_final_evaluation"] = _tuning_with(STALE_MEAN_CTES_SQL, "SELECT penalty, rmse FROM s_curve")

# Models 2 and 3 use the unpenalized movie and user effects of the grid fit.
UNPENALIZED_PREDICTIONS_CTES_SQL = """m2 AS (
    SELECT t.rating, (SELECT mu FROM mu) + bm.b AS pred FROM test t
    LEFT JOIN g_bm bm ON bm.penalty = 0 AND bm.movie_id = t.movie_id
),
m3 AS (
    SELECT t.rating, (SELECT mu FROM mu) + bm.b + bu.b AS pred FROM test t
    LEFT JOIN g_bm bm ON bm.penalty = 0 AND bm.movie_id = t.movie_id
    LEFT JOIN g_bu bu ON bu.penalty = 0 AND bu.user_id = t.user_id
)"""

REFERENCE_SQL["model_comparison"] = _tuning_with(
    UNPENALIZED_PREDICTIONS_CTES_SQL,
    """SELECT 1 AS step, 'Just the average' AS method,
              sqrt(avg(power(rating - (SELECT mu FROM mu), 2))) AS rmse FROM test
       UNION ALL
       SELECT 2, 'Movie effects', CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END FROM m2
       UNION ALL
       SELECT 3, 'Movie and user effects',
              CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END FROM m3
       UNION ALL
       SELECT 4, 'Movie_user_year_effects', rmse FROM g_curve WHERE penalty = 0
       UNION ALL
       SELECT 5, 'Movie_reg_user_year_effects', (SELECT rmse FROM best)""",
)

REFERENCE_SQL["improvement_ratio"] = _tuning_with(
    UNPENALIZED_PREDICTIONS_CTES_SQL
    + """,
r3 AS (SELECT CASE WHEN count(pred) = count(*) THEN sqrt(avg(power(rating - pred, 2))) END AS r FROM m3)""",
    "SELECT CASE WHEN r3.r <> 0 THEN c.rmse / r3.r END AS ratio FROM r3, (SELECT rmse FROM g_curve WHERE penalty = 0) c",
)

# Data-quality reports over the raw log and catalogue.
REFERENCE_SQL["catalog_key_check"] = """
WITH listed AS (
    SELECT movie_id, count(*) AS n_listings FROM movie_catalog GROUP BY movie_id HAVING count(*) >= 2
),
variants AS (
    SELECT movie_id, count(*) AS n_distinct FROM (SELECT DISTINCT movie_id, title, genres FROM movie_catalog)
    GROUP BY movie_id
)
SELECT movie_id, n_listings, n_distinct FROM listed JOIN variants USING (movie_id)
"""

REFERENCE_SQL["orphan_ratings"] = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM rating_events
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog)
GROUP BY movie_id
"""

REFERENCE_SQL["validate_ratings"] = f"""
WITH valid AS (
    SELECT * FROM rating_events
    WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL AND rating IN {HALF_STARS_SQL}
)
SELECT 'null_movie' AS rule, count(*) FILTER (WHERE movie_id IS NULL) AS n_rows FROM rating_events
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM rating_events
UNION ALL SELECT 'null_epoch', count(*) FILTER (WHERE epoch_s IS NULL) FROM rating_events
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN {HALF_STARS_SQL}) FROM rating_events
UNION ALL SELECT 'unknown_movie',
    count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog)) FROM rating_events
UNION ALL SELECT 'repeat_row', CAST(coalesce(sum(copies - 1), 0) AS BIGINT)
    FROM (SELECT count(*) AS copies FROM rating_events GROUP BY user_id, movie_id, rating, epoch_s, received_at)
UNION ALL SELECT 'superseded',
    (SELECT count(*) FROM (SELECT DISTINCT * FROM valid)) - (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM valid))
"""

REFERENCE_SQL["duplicate_rating_report"] = """
WITH e AS (SELECT * FROM rating_events WHERE movie_id IS NOT NULL),
pairs AS (
    SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings
    FROM e GROUP BY user_id, movie_id HAVING count(*) >= 2
),
variants AS (
    SELECT user_id, movie_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM e) GROUP BY user_id, movie_id
)
SELECT user_id, movie_id, n_rows, n_distinct_rows, n_distinct_ratings FROM pairs JOIN variants USING (user_id, movie_id)
"""

REFERENCE_SQL["late_arrival_report"] = """
WITH d AS (
    SELECT epoch_us(received_at) // 1000000 - epoch_s AS delay FROM rating_events WHERE epoch_s IS NOT NULL
),
b AS (
    SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay < 60 THEN 'minute' WHEN delay < 3600 THEN 'hour'
                WHEN delay < 86400 THEN 'day' ELSE 'late' END AS bucket, delay
    FROM d
)
SELECT k.bucket, count(b.delay) AS n_rows, max(b.delay) AS max_delay_s
FROM (VALUES ('early'), ('minute'), ('hour'), ('day'), ('late')) k(bucket) LEFT JOIN b ON b.bucket = k.bucket
GROUP BY k.bucket
"""

REFERENCE_SQL["genre_vocabulary"] = """
SELECT raw_genre, lower(trim(raw_genre)) AS genre, count(*) AS n_listings
FROM (SELECT unnest(list_distinct(string_split(genres, '|'))) AS raw_genre FROM movie_catalog WHERE genres IS NOT NULL)
WHERE trim(raw_genre) <> ''
GROUP BY raw_genre
"""

REFERENCE_SQL["implausible_release_years"] = _with(
    FACTS_CTES_SQL,
    """SELECT d.movie_id, d.title, d.release_year, CAST(year(f.first_time) AS INTEGER) AS first_rating_year
       FROM dim d LEFT JOIN (SELECT movie_id, min(rating_time) AS first_time FROM facts GROUP BY movie_id) f
         ON d.movie_id = f.movie_id
       WHERE NOT d.conflicting AND d.release_year IS NOT NULL
         AND (TRY_CAST(d.release_year AS BIGINT) < 1880 OR TRY_CAST(d.release_year AS BIGINT) > year(f.first_time))""",
)

REFERENCE_SQL["facts_overview"] = _with(
    FACTS_CTES_SQL,
    """SELECT count(*) AS n_facts, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
              (SELECT count(*) FROM movie_catalog) AS n_catalog_rows,
              count(*) FILTER (WHERE title IS NULL) AS n_null_title,
              count(*) FILTER (WHERE release_year IS NULL) AS n_null_year,
              avg(rating) AS mean_rating
       FROM facts""",
)

# Profiles of the development rows (the outer split's non-held-out rows).
REFERENCE_SQL["profile_summary"] = _with(
    SIDES_CTES_SQL,
    """SELECT c AS column_name, 'numeric' AS kind, min(v) AS min, quantile_cont(v, 0.25) AS q1,
              quantile_cont(v, 0.5) AS median, avg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max,
              count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) AS n_rows
       FROM (SELECT unnest(['user_id', 'movie_id', 'rating', 'epoch_s']) AS c,
                    unnest([CAST(user_id AS DOUBLE), CAST(movie_id AS DOUBLE), rating, CAST(epoch_s AS DOUBLE)]) AS v
             FROM dev)
       GROUP BY c
       UNION ALL
       SELECT c, 'character', NULL, NULL, NULL, NULL, NULL, NULL, count(*) FILTER (WHERE v IS NULL), count(*)
       FROM (SELECT unnest(['title', 'genres']) AS c, unnest([title, genres]) AS v FROM dev)
       GROUP BY c""",
)

REFERENCE_SQL["profile_missing"] = _with(
    SIDES_CTES_SQL,
    """SELECT side, n_missing, n_missing > 0 AS any_missing FROM (
           SELECT CASE WHEN held_out THEN 'validation' ELSE 'dev' END AS side,
                  sum(CAST(user_id IS NULL AS INTEGER) + CAST(movie_id IS NULL AS INTEGER)
                      + CAST(rating IS NULL OR isnan(rating) AS INTEGER) + CAST(epoch_s IS NULL AS INTEGER)
                      + CAST(title IS NULL AS INTEGER) + CAST(genres IS NULL AS INTEGER))::BIGINT AS n_missing
           FROM outer_split GROUP BY 1)""",
)

REFERENCE_SQL["profile_structure"] = _with(
    SIDES_CTES_SQL,
    """SELECT position, column_name, data_type, (SELECT count(*) FROM dev) AS n_rows
       FROM (VALUES (1, 'user_id', 'bigint'), (2, 'movie_id', 'bigint'), (3, 'rating', 'double'),
                    (4, 'epoch_s', 'bigint'), (5, 'rating_time', 'timestamp'), (6, 'title', 'string'),
                    (7, 'genres', 'string'), (8, 'release_year', 'string')) t(position, column_name, data_type)""",
)

REFERENCE_SQL["preview_rows"] = _with(
    SIDES_CTES_SQL,
    """SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id) AS INTEGER) AS rank, *
       FROM dev ORDER BY user_id, movie_id LIMIT 6""",
)

REFERENCE_SQL["ratings_per_release_year"] = _with(
    SIDES_CTES_SQL, "SELECT release_year, count(*) AS n_ratings FROM dev GROUP BY release_year"
)

REFERENCE_SQL["rating_histogram"] = _with(
    SIDES_CTES_SQL,
    """SELECT ceil(rating / 0.5 - 0.5) * 0.5 AS bin_center, count(*) AS n_rows,
              (SELECT avg(rating) FROM dev) AS mean_rating
       FROM dev GROUP BY 1""",
)

REFERENCE_SQL["release_year_group_size"] = _with(
    SIDES_CTES_SQL,
    "SELECT user_id, movie_id, release_year, count(*) OVER (PARTITION BY release_year) AS year_rows FROM dev",
)

# Summaries of the fact table.
REFERENCE_SQL["genre_breakdown"] = _with(
    FACTS_CTES_SQL
    + """,
listed AS (
    SELECT movie_id, rating,
           list_distinct(list_filter(list_transform(string_split(genres, '|'), lambda x: lower(trim(x))),
                                     lambda x: x <> '' AND x <> '(no genres listed)')) AS gl
    FROM facts
)""",
    """SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
       FROM (SELECT movie_id, rating, unnest(gl) AS genre FROM listed WHERE len(gl) > 0
             UNION ALL
             SELECT movie_id, rating, NULL FROM listed WHERE gl IS NULL OR len(gl) = 0)
       GROUP BY genre""",
)

REFERENCE_SQL["movie_rating_stats"] = _with(
    FACTS_CTES_SQL,
    """SELECT movie_id, min(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating,
              min(rating_time) AS first_rating_time, max(rating_time) AS last_rating_time
       FROM facts GROUP BY movie_id""",
)

REFERENCE_SQL["user_rating_stats"] = _with(
    FACTS_CTES_SQL,
    """SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
              min(rating_time) AS first_rating_time, max(rating_time) AS last_rating_time
       FROM facts GROUP BY user_id""",
)

REFERENCE_SQL["movie_popularity_top"] = _with(
    FACTS_CTES_SQL,
    """SELECT * FROM (
           SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS rank,
                  movie_id, min(title) AS title, count(*) AS n_ratings, avg(rating) AS mean_rating
           FROM facts GROUP BY movie_id)
       WHERE rank <= 20""",
)

REFERENCE_SQL["user_activity_histogram"] = _with(
    FACTS_CTES_SQL,
    """SELECT n_ratings, count(*) AS n_users
       FROM (SELECT user_id, count(*) AS n_ratings FROM facts GROUP BY user_id) GROUP BY n_ratings""",
)

REFERENCE_SQL["ratings_by_month"] = _with(
    FACTS_CTES_SQL,
    """SELECT CAST(date_trunc('month', rating_time) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS mean_rating
       FROM facts GROUP BY 1""",
)

# Parse of ratings.dat dump lines: the first failing rule, else the typed fields.
DUMP_RATING_PARTS_CTES_SQL = """
rating_lines AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS body
    FROM dump_lines WHERE ends_with(file_name, 'ratings.dat')
),
rating_fields AS (
    SELECT *, string_split(body, '::') AS f FROM rating_lines
),
rating_parts AS (
    SELECT file_name, line_no, line,
           CASE WHEN trim(body) = '' THEN 'blank'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN NOT (regexp_full_match(trim(f[1]), '[0-9]+') AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
                          AND regexp_full_match(trim(f[2]), '[0-9]+') AND TRY_CAST(trim(f[2]) AS BIGINT) IS NOT NULL
                          AND regexp_full_match(trim(f[3]), '[0-9]+(\\.[0-9]+)?')
                          AND regexp_full_match(trim(f[4]), '[0-9]+') AND TRY_CAST(trim(f[4]) AS BIGINT) IS NOT NULL)
                     THEN 'bad_number'
           END AS reason,
           f
    FROM rating_fields
),
dump_ratings AS (
    SELECT file_name, line_no, CAST(trim(f[1]) AS BIGINT) AS user_id, CAST(trim(f[2]) AS BIGINT) AS movie_id,
           CAST(trim(f[3]) AS DOUBLE) AS rating, CAST(trim(f[4]) AS BIGINT) AS epoch_s
    FROM rating_parts WHERE reason IS NULL
)"""

# movies.dat dump lines cut at their first two separators.
DUMP_MOVIE_LINES_CTES_SQL = """
movie_lines AS (
    SELECT *, strpos(line, '::') AS p1
    FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line
          FROM dump_lines WHERE ends_with(file_name, 'movies.dat'))
),
movie_cut AS (
    SELECT file_name, line_no,
           CASE WHEN p1 = 0 THEN line ELSE substr(line, 1, p1 - 1) END AS first,
           CASE WHEN p1 = 0 THEN '' ELSE substr(line, p1 + 2) END AS rest
    FROM movie_lines
),
dump_movie_rows AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(trim(first), '[0-9]+') THEN TRY_CAST(trim(first) AS BIGINT) END AS movie_id,
           CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
           CASE WHEN strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
    FROM movie_cut
),
dump_movies AS (
    SELECT movie_id,
           CASE WHEN NOT conflicting THEN title END AS title,
           CASE WHEN NOT conflicting THEN genres END AS genres,
           CASE WHEN NOT conflicting THEN nullif(regexp_extract(title, '\\(([0-9]+)\\)', 1), '') END AS release_year
    FROM (
        SELECT movie_id, min(title) AS title, min(genres) AS genres,
               (count(DISTINCT title) > 1 OR count(DISTINCT genres) > 1) AS conflicting
        FROM dump_movie_rows WHERE movie_id IS NOT NULL GROUP BY movie_id
    )
)"""

DUMP_FACTS_CTES_SQL = (
    DUMP_RATING_PARTS_CTES_SQL
    + ","
    + DUMP_MOVIE_LINES_CTES_SQL
    + f""",
dump_latest AS (
    SELECT user_id, movie_id, rating, epoch_s FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC, rating DESC) AS rn
        FROM (SELECT * REPLACE (CASE WHEN epoch_s > 253402300799 THEN epoch_s // 1000 ELSE epoch_s END AS epoch_s)
              FROM dump_ratings WHERE rating IN {HALF_STARS_SQL})
    ) WHERE rn = 1
),
dump_facts AS (
    SELECT r.user_id, r.movie_id, r.rating, r.epoch_s,
           CASE WHEN r.epoch_s BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(r.epoch_s * 1000000) END
               AS rating_time,
           m.title, m.genres, m.release_year
    FROM dump_latest r LEFT JOIN dump_movies m ON r.movie_id = m.movie_id
)"""
)

REFERENCE_SQL["parse_rating_lines"] = _with(DUMP_RATING_PARTS_CTES_SQL, "SELECT * FROM dump_ratings")
REFERENCE_SQL["dump_line_quarantine"] = _with(
    DUMP_RATING_PARTS_CTES_SQL, "SELECT file_name, line_no, line, reason FROM rating_parts WHERE reason IS NOT NULL"
)
REFERENCE_SQL["parse_movie_lines"] = _with(DUMP_MOVIE_LINES_CTES_SQL, "SELECT * FROM dump_movie_rows")
REFERENCE_SQL["text_dumps_to_facts"] = _with(DUMP_FACTS_CTES_SQL, "SELECT * FROM dump_facts")
REFERENCE_SQL["dump_catalog_differences"] = _with(
    FACTS_CTES_SQL + "," + DUMP_MOVIE_LINES_CTES_SQL,
    """SELECT d.movie_id,
              CASE WHEN c.movie_id IS NULL THEN 'new' ELSE 'changed' END AS change,
              d.title AS dump_title, d.genres AS dump_genres, c.title AS catalog_title, c.genres AS catalog_genres
       FROM dump_movies d LEFT JOIN dim c ON d.movie_id = c.movie_id
       WHERE c.movie_id IS NULL OR d.title IS DISTINCT FROM c.title OR d.genres IS DISTINCT FROM c.genres""",
)

# Every unseen (user, movie) pair of dev users scored by the final model, ten best kept.
REFERENCE_SQL["recommend_top_movies"] = _with(
    TUNING_CTES_SQL,
    """SELECT user_id, rank, movie_id, pred FROM (
           SELECT u.user_id, m.movie_id, (SELECT mu FROM dev_mu) + m.b + u.b + y.b AS pred,
                  CAST(row_number() OVER (PARTITION BY u.user_id
                       ORDER BY (SELECT mu FROM dev_mu) + m.b + u.b + y.b DESC, m.movie_id) AS INTEGER) AS rank
           FROM (SELECT DISTINCT user_id FROM dev_rows) d
           JOIN f_bu u ON u.user_id = d.user_id
           CROSS JOIN f_bm m
           LEFT JOIN dim ON dim.movie_id = m.movie_id
           JOIN f_by y ON y.release_year IS NOT DISTINCT FROM dim.release_year
           WHERE NOT EXISTS (SELECT 1 FROM facts f WHERE f.user_id = u.user_id AND f.movie_id = m.movie_id))
       WHERE rank <= 10""",
)

# Dump facts scored by the final model, a missing effect counting as zero.
REFERENCE_SQL["score_dump_ratings"] = _with(
    TUNING_CTES_SQL + "," + DUMP_FACTS_CTES_SQL,
    """SELECT d.user_id, d.movie_id, d.rating,
              (SELECT mu FROM dev_mu) + coalesce(m.b, 0) + coalesce(u.b, 0) + coalesce(y.b, 0) AS pred,
              u.b IS NOT NULL AS known_user, m.b IS NOT NULL AS known_movie
       FROM dump_facts d
       LEFT JOIN f_bm m ON m.movie_id = d.movie_id
       LEFT JOIN f_bu u ON u.user_id = d.user_id
       LEFT JOIN f_by y ON y.release_year IS NOT DISTINCT FROM d.release_year""",
)
