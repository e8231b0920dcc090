-- The valid feedback about catalog movies.
-- uses: valid_feedback, movie_titles
SELECT valid_feedback.*, movie_id FROM valid_feedback JOIN movie_titles ON title = movie_title
