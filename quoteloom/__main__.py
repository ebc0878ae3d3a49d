from quoteloom.cli import main

raise SystemExit(main())
