-- uses: served_stability
SELECT period AS shown_date, score_count, psi, status FROM served_stability WHERE series = 'day'
