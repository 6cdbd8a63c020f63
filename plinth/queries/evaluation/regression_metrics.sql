-- uses: model_metrics
SELECT * FROM model_metrics WHERE model != 'blend'
