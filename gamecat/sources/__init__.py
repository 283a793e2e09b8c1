"""Readers for the catalogue's inputs."""
