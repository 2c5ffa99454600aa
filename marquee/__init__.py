"""marquee: movie catalogue and ratings analytics on Spark."""
