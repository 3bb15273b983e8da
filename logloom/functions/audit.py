"""Audit log field paths and predicates used by reports."""

from __future__ import annotations

from pyspark.sql import Column

SERVICE_PATH = "protoPayload.serviceName"
METHOD_PATH = "protoPayload.methodName"
PRINCIPAL_PATH = "protoPayload.authenticationInfo.principalEmail"
AUTHORIZATION_INFO_PATH = "protoPayload.authorizationInfo"


def is_denial(check: Column) -> Column:
    """Return true for a non-null `authorizationInfo` element whose `granted` field is false or null."""
    return check.isNotNull() & ~check.granted.eqNullSafe(True)
