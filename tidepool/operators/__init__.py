"""DataFrame-to-DataFrame operators: text statistics, flow reports, graphs and keyed state."""
