"""DataFrame-to-DataFrame transformations: staging, marts, checks and analyses."""
