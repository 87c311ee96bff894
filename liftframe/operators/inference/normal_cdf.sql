SELECT experiment_id, z_score, if(z_score < 0, p_value / 2, 1 - p_value / 2) AS normal_cdf
FROM {{two_proportion_test}}
