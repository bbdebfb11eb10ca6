"""Sources: table access, upload admission and routing, workbook decoding."""

from rigsync.sources.tables import Tables
from rigsync.sources.uploads import file_admission, tenant_routing, upload_context

__all__ = ["Tables", "file_admission", "tenant_routing", "upload_context"]

import pkgutil as _pkgutil

# Independent SQL statements of admission and routing, used to cross-check them.
UPLOAD_ADMISSION_SQL = _pkgutil.get_data(__name__, "upload_admission.sql").decode("utf-8")
TENANT_CODES_SQL = _pkgutil.get_data(__name__, "tenant_codes.sql").decode("utf-8")
