"""shelfscope: Spark jobs for product-review catalogs.

Lands raw JSON Lines as Parquet, reconciles and profiles tables, cleans review
and item text, filters and samples user-item interactions, builds hashed TF-IDF
item vectors and rating-weighted user profiles, and recommends each user's
nearest items by exact or random-projection-hashed similarity joins.
"""

__version__ = "0.1.0"
