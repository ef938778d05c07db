-- uses: window_stability
SELECT * FROM window_stability WHERE feature != 'pred_score'
