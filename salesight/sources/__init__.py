"""Readers for the job's inputs: landed tables, sale CSV text, directory pages and the weather service."""
