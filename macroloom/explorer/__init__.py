"""Query API for notebooks and ad hoc analysis.

Each step returns a lazy selection of entities. Traversing a relationship takes a single join,
regardless of how many entities are selected::

    db = Database(spark, data_dir)
    db.categories(13).subtree().series().tagged("monthly").page("popularity", "desc", limit=10)
    db.series().search("timber price").related_tags("nsa").page()
    db.observations(["A", "B"], frequency="q", units="pc1").wide("series_id", ["A", "B"])
"""

from macroloom.explorer.database import Database

__all__ = ["Database"]
