-- uses: model_metrics
SELECT r.run_id, coalesce(b.n_rows, 0) AS n_rows, b.cv_mape, b.cv_r2,
    ridge.cv_mape AS baseline_mape, ridge.cv_mape - b.cv_mape AS gain,
    if(b.cv_mape <= 22 AND b.cv_r2 >= 0.82, 'PASS', 'FAIL') AS gate
FROM (SELECT DISTINCT run_id FROM holdout_scores) r
LEFT JOIN model_metrics b ON b.run_id = r.run_id AND b.model = 'blend'
LEFT JOIN model_metrics ridge ON ridge.run_id = r.run_id AND ridge.model = 'ridge'
