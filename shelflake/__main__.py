from shelflake.cli import main

raise SystemExit(main())
