"""DataFrame-to-DataFrame operators: cleaning, dimensions, KPIs and analyses."""
