"""Readers, writers and stores for catalogs, images and vectors."""
