"""Spark jobs for a CRM data platform: batch analytics, keyed tables, change data capture, rule-driven audits and micro-batch streams."""
