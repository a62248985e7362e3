"""DataFrame plans of the silver, gold, metric, report and check layers."""
