"""DuckDB statements for the queries in ``classification``."""

LABEL_FIRST_MATRIX = """
SELECT label::DOUBLE AS label, if(isfinite(feature1), feature1, NULL) AS feature1,
       if(isfinite(feature2), feature2, NULL) AS feature2
FROM labelled_samples WHERE label IN (0, 1)"""
