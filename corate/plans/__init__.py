"""Skew-resistant query plans: joins, rankings, tiles and shards."""
