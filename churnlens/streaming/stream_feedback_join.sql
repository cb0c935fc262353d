-- Feedback rows with the score and version of the prediction they judge.
SELECT f.feedback_id, p.prediction_id, f.msno, f.snapshot_date, f.actual_churn,
       p.churn_probability, p.model_version
FROM label_feedback f LEFT JOIN prediction_log p ON p.prediction_id = f.prediction_id
