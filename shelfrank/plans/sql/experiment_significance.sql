-- The p-value is Craig's integral for the normal tail, by the midpoint rule.
-- uses: experiment_actions
WITH kinds AS (
    SELECT unnest(['click', 'addtocart', 'transaction']) AS kind
), units AS (
    SELECT kind, count(*) FILTER (action_type = kind) / count(DISTINCT impression_id) AS rate,
           if(arm = 'control', rate, NULL) AS a, if(arm = 'treatment', rate, NULL) AS b
    FROM experiment_actions, kinds
    WHERE user_id IS NOT NULL
    GROUP BY kind, arm, user_id
), arms AS (
    SELECT kind AS action_type, count(a) AS control_users, count(b) AS treatment_users,
           avg(sign(a)) AS control_rate, avg(sign(b)) AS treatment_rate,
           treatment_rate / nullif(control_rate, 0) - 1 AS lift,
           avg(sign(coalesce(a, b))) AS pooled_rate,
           1 / nullif(count(a), 0) + 1 / nullif(count(b), 0) AS scale,
           (var_pop(a) * count(a) + var_pop(b) * count(b)) / nullif(count(a) + count(b) - 2, 0)
               AS pooled_variance,
           pow(treatment_rate - control_rate, 2)
               / nullif(pooled_rate * (1 - pooled_rate) * scale, 0) AS chi_square,
           (avg(b) - avg(a)) / nullif(sqrt(pooled_variance * scale), 0) AS t_statistic
    FROM kinds LEFT JOIN units USING (kind)
    GROUP BY kind
), tested AS (
    SELECT *, (SELECT avg(exp(-chi_square / 2 / pow(sin((step + 0.5) / 200000 * pi() / 2), 2)))
               FROM range(200000) AS t(step)) AS p_value
    FROM arms
)
SELECT action_type, control_users, treatment_users, control_rate, treatment_rate, lift, chi_square,
       p_value, t_statistic,
       coalesce(action_type = 'addtocart' AND lift < -0.05 AND p_value < 0.01, false)
           AS should_abort
FROM tested
