"""Example of a custom recommendation algorithm.

Register it for serving with ``Router(model).register("popularity", MostLikedRecommender())``, and evaluate it with
``compare_systems(holdout, {**SYSTEMS, "most_fans": MostLikedRecommender()})``.
"""

from __future__ import annotations

from pyspark.sql.functions import col, count, desc

from marquee.operators.lists import scan_chart
from marquee.operators.ordering import number_rows
from marquee.recommenders.model import Model
from marquee.recommenders.router import Ranker
from marquee.runtime import checkpoint


class MostLikedRecommender:
    """Recommends the unseen movies that the most users rate highly."""

    def train(self, model: Model) -> Ranker:
        """Rank all catalog movies by like count (``fans``) and return a ranker that uses this order."""
        liked_df = model.ratings.where(col("rating") >= model.settings.liked_rating)
        like_counts_df = liked_df.groupBy("movie_id").agg(count("*").alias("fans"))
        movies_df = (
            model.catalog.select("movie_id")
            .join(like_counts_df, "movie_id", "left")
            .fillna({"fans": 0})
        )
        ranked_df = checkpoint(
            number_rows(movies_df, [], [desc("fans"), "movie_id"], "place")
        )
        return lambda audience: scan_chart(audience, ranked_df)
