"""Warehouse models, pipelines, reports and audits as DataFrame plans."""
