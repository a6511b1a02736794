"""Outputs: the key-value KPI table, processed CSV batches, the batch archive and the catalog."""
