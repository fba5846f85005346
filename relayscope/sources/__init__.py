"""Readers and parsers for the publish and relay logs, the server list and the stored records."""
