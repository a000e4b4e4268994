"""Daily demand forecasting: features, a seasonal naive baseline, recursive gradient boosting and evaluation.

Every operator accepts grouping ``keys``, such as country or stock code, and processes all series at once.
Without keys, it processes a single series aggregated over all sales.
"""
