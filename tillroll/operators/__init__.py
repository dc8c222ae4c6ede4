"""DataFrame-to-DataFrame transformations. They do not accept paths or publish output."""
