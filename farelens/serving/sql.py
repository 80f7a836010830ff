"""DuckDB reference queries used by the tests to verify the output of the serving jobs."""

from farelens.tracking.sql import model_type_expr

DEPLOYMENT_READINESS = f"""
WITH folders AS (
    SELECT workspace_id, list(file_path) AS paths,
           max('models/winning_model/tuned_' || nullif({model_type_expr("file_text")}, '') || '.pkl')
               FILTER (file_path = 'models/winning_model/best_config.json') AS named,
           min(file_path) FILTER (regexp_full_match(file_path, 'models/winning_model/tuned_[^/]*[.]pkl')) AS tuned
    FROM asset_files GROUP BY workspace_id
)
SELECT workspace_id,
       if(list_contains(paths, named), named, coalesce(tuned, 'models/engineered/gradient_boosting.pkl')) AS model_path,
       if(list_contains(paths, named), 'config', if(tuned IS NULL, 'default', 'any_tuned')) AS resolved_by,
       list_contains(paths, model_path) AS has_model,
       list_contains(paths, 'models/engineered/scaler.pkl') AS has_scaler,
       list_contains(paths, 'notebooks/taxi_zone_lookup.csv') AS has_lookup,
       has_model AND has_scaler AND has_lookup AS ready
FROM folders
"""
