-- uses: labelled_verdicts
SELECT model_name, label, prediction, count(*) AS readings FROM labelled_verdicts GROUP BY ALL
