"""Constraint checks, validations and audits for unvalidated tables."""
