"""DataFrame-to-DataFrame transformations for the recommender, independent of any storage root."""
