"""DuckDB statements for the queries in ``spreads``."""

from foresail.plans.inputs_sql import TURBINE_HISTORY

RESIDUAL_QUANTILES = f"""
WITH {TURBINE_HISTORY}
SELECT a.item_id, h::INT AS h, count(*) AS n_residuals, quantile_cont(b.y - a.y, 0.1) AS q10,
       quantile_cont(b.y - a.y, 0.5) AS q50, quantile_cont(b.y - a.y, 0.9) AS q90
FROM (SELECT *, unnest(range(1, 13)) AS h FROM history) a
JOIN history b ON a.item_id = b.item_id AND b.t = a.t + h
GROUP BY a.item_id, h"""
