"""DataFrame transformations. Each processes all shops and months at once."""
