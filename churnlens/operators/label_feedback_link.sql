-- Feedback with links to vanished predictions cleared.
SELECT f.feedback_id,
       CASE WHEN EXISTS (SELECT 1 FROM prediction_log p WHERE p.prediction_id = f.prediction_id)
            THEN f.prediction_id END AS prediction_id,
       f.msno, f.snapshot_date, f.actual_churn, f.feedback_date, f.created_at
FROM label_feedback f
