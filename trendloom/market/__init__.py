"""DataFrame transformations for market data: prices, companies, quotes and requests."""
