"""Delivery: rendered lines, delimited files, JSON payloads, outbox, manifests."""
