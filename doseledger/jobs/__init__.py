"""Jobs that operate a warehouse: deploy, refresh, publish and monitor."""
