"""Models fitted to the postings: classification, clustering, topic modelling and forecasting."""
