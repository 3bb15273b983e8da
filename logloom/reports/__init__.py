"""Read-only analyses of messages, schemas, labels and stored logs."""
