"""Readers for the stored catalog, the shop feeds and other inputs."""
