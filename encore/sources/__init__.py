"""Inputs: landed CSV objects, their layouts and manifests, and unions of play tables."""
