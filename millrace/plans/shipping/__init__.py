"""Shipping pipeline: clean raw shipment and CRM exports and build a star schema, reports and audits."""
