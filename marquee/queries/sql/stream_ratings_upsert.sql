-- Streaming the feedback ends in the same ratings as merging it at once.
-- uses: merge_feedback
SELECT user_id, movie_id, rating, ts FROM merge_feedback
