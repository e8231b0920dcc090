-- The store holds each valid event once.
-- uses: valid_feedback
SELECT * FROM valid_feedback
