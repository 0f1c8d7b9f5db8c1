"""DataFrame-to-DataFrame operators of the warehouse: staging, upserts, mart and checks."""
