"""The scoring service's protocol: payloads, requests, calls and responses."""
