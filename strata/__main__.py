"""``python -m strata <job> --tables <folder>``: run one ready-made job (see strata.cli)."""

from strata.cli import main

raise SystemExit(main())
