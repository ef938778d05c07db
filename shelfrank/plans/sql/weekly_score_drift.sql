-- uses: served_stability
SELECT period AS week_start, score_count, psi, status FROM served_stability WHERE series = 'week'
