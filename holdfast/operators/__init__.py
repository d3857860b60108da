"""DataFrame-to-DataFrame transformations that do not depend on storage paths or publish output."""
