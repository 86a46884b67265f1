"""Readers for the invoice tables and for raw CSV exports."""
