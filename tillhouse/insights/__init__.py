"""Analytics beyond the standard reports, and approximations for tables where exact computation is too expensive."""
