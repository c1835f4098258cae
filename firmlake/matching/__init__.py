"""Fuzzy name matching: similar companies, misspelt partner names and partner entity resolution."""
