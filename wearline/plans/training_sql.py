"""DuckDB SQL for the model query columns that do not depend on a trained model."""

from wearline.plans.shared_sql import bin_index_sql, unpivot_sql
from wearline.schema import FEATURES

_FEATURES_NOT_NULL = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)

DRIFT_FROM_FIRST_FLEET = f"""
WITH training AS (
    SELECT DISTINCT * FROM readings WHERE unit_number % 3 != 0 AND {_FEATURES_NOT_NULL}
    QUALIFY filename = min(filename) OVER ()),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM {unpivot_sql("training", FEATURES)} GROUP BY ALL),
shares AS (
    SELECT filename, feature, edge, count(*) AS n, avg(({bin_index_sql("x", "lo", "hi", 10)} <= edge)::INT) AS share
    FROM (FROM {unpivot_sql("test_readings", FEATURES, "filename")} UNION ALL FROM {unpivot_sql("training", FEATURES)})
    JOIN ranges USING (feature), range(-1, 11) AS edges(edge)
    WHERE x IS NOT NULL GROUP BY ALL)
SELECT live.filename, feature, live.n AS n_values, max(abs(live.share - known.share)) AS distance,
       round(distance, 12) > 0.5 AS drifted
FROM shares live JOIN shares known USING (feature, edge)
WHERE live.filename IS NOT NULL AND known.filename IS NULL GROUP BY live.filename, feature, live.n"""
