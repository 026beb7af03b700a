-- uses: oasis_scores
SELECT LEAST(floor(oasis_prob * 10), 9)::INTEGER AS band, COUNT(*)::BIGINT AS stays,
  AVG(oasis_prob) AS mean_prob, AVG(hospital_expire_flag::DOUBLE) AS death_rate
FROM oasis_scores WHERE oasis_prob IS NOT NULL AND hospital_expire_flag IS NOT NULL
GROUP BY 1
