"""Fixed-size sketches that approximate counts and quantiles that are expensive to compute exactly."""
