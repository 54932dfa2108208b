"""DataFrame-to-DataFrame operators; each works on all routes at once and keys its output by route."""
