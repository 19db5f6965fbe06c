"""Ledger processing: settlement, postings, statements and account version history."""
